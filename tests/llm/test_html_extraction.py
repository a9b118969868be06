"""Tests for HTML boilerplate removal using neighbouring-page diffs and markup heuristics."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carelake.llm.html_extraction import extract_main_text
from carelake.llm.html_lines import extract_text_lines
from carelake.llm.queries import extract_page_texts
from carelake.llm.tables import read_pages
from tests.llm.helpers import collect_by_id, make_pages_df, generate_text

ARTICLE_TEXT = generate_text("story", 40)
STANDALONE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>a &amp;lt; b&#33; &eacute;&#x41;</p><p> \n </p><P>1 < 2\n\t3<br>4": (
        "a &lt; b! éA\n1 < 2 3\n4"
    ),
    "<p>un<b>bro</b>ken <a href='x>y'>link</a> in text</p>": "unbroken link in text",
    "<script>a='</p><p>x'</script><style>p{}</style><!-- <p>y</p> --><title>t</title>z": "z",
    "<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>": "one\ntwo\na\nb",
    "<p class=ad>buy<p>kept <button>press</button>whole<p hidden>no": "kept whole",
    f"a&#{'9' * 5000};": "a\ufffd",
    "<p>cut off <a hre": "cut off",
    "<p>text</p><!-- never closed": "text",
    "<div>" * 20_000 + "deep": "deep",
    "<header><h1>Site</h1></header><nav>menu</nav><div id='cookie-notice'>cookies</div><main>"
    f"<article><header><h1>Title</h1></header><p>{ARTICLE_TEXT}</p><div class='ad'>buy</div>"
    "<h2 id='social-life'>Part</h2><footer>tags</footer></article>"
    "<section class='comments'><article><p>first!</p></article></section></main>"
    "<aside>more</aside><form><p>name</p></form><footer>legal</footer>": f"Title\n{ARTICLE_TEXT}\nPart",
    f"<form><div class='has-sidebar'><h1>Title</h1><p>{ARTICLE_TEXT}</p><div class='sidebar'>more</div>"
    "<div><a href='/'>Home</a> | <a href='/a'>About</a></div></div></form>": f"Title\n{ARTICLE_TEXT}",
    f"<div><p>{ARTICLE_TEXT}</p></div><article><a href='/b'>Next story</a></article>": ARTICLE_TEXT,
    "<div class='main-header'>Site</div><div class='entry-header'><h1>Title</h1></div>"
    f"<div class='entry-content'>{ARTICLE_TEXT}</div><div>Weather: fine</div>": f"Title\n{ARTICLE_TEXT}",
    f"<div class='post-title'><h1>Title</h1></div><div>{ARTICLE_TEXT}</div>": f"Title\n{ARTICLE_TEXT}",
    f"<form><div class='menu'>Home</div><div id='content'><p>{ARTICLE_TEXT}</div></form>": ARTICLE_TEXT,
    f"<div class='sidebar-left'><article><p>{ARTICLE_TEXT}</article><aside>more</aside></div>": ARTICLE_TEXT,
    f"<article><p>brief</article><div class='sidebar'><article><p>{ARTICLE_TEXT}</article></div>": "brief",
    f"<article></article><div class='comments'><article><p>{ARTICLE_TEXT}</article></div>": "",
    f"<form><p>{ARTICLE_TEXT}</form>": "",
    f"<div itemprop='articleBody' class='kAdNqP hasSidebar'><p>{ARTICLE_TEXT}<div id='adSlot'>buy</div>"
    "<div class='commentList'>first!</div><p itemprop='comment'>second</div><p>Weather": ARTICLE_TEXT,
    "<p>x = 1 <span class='comment'># one</span><ins class='adsbygoogle'>buy</ins>": "x = 1 # one",
    "<html class='ads'><p>shown<p style='Visibility: hidden'>no": "shown",
}


def make_templated_page(template, article, title=None):
    """Build a page whose boilerplate can only be detected by diffing against its neighbours."""
    blocks = [
        generate_text(f"{template} top", 12),
        article,
        generate_text(f"{template} end", 30),
    ]
    return f"<title>{title or article[:20]}</title>" + "".join(
        f"<div>{b}</div>" for b in blocks
    )


def extracted(spark, pages):
    rows = [(i, url, page) for i, (url, page) in enumerate(pages)]
    texts = collect_by_id(
        extract_main_text(make_pages_df(spark, rows).repartition(3)), "text"
    )
    return [texts[i] for i in range(len(rows))]


def test_standalone_pages_use_markup_heuristics(spark):
    assert extracted(spark, [(None, page) for page in STANDALONE_PAGE_CASES]) == list(
        STANDALONE_PAGE_CASES.values()
    )


def test_removes_boilerplate_per_site_section(spark, join_strategy):
    sections = ["a.test/blog", "a.test/shop", "b.test/blog"]
    articles = [generate_text(i, 5) for i in range(300)]
    pages = [
        (
            f"https://{sections[i % 3]}/{i}",
            make_templated_page(sections[i % 3], article),
        )
        for i, article in enumerate(articles)
    ]
    assert extracted(spark, pages) == articles


def test_pages_from_different_hosts_are_not_compared(spark):
    texts = extracted(
        spark,
        [(f"http://{host}.test/", make_templated_page("x", host)) for host in "ab"],
    )
    assert [text.count("\n") for text in texts] == [2, 2]


def test_recrawled_and_duplicate_pages_keep_their_content(spark):
    pages = [
        ("http://a.test/1", make_templated_page("x", "first")),
        ("http://a.test/2", make_templated_page("x", ARTICLE_TEXT)),
        (
            "https://A.test/2#top",
            make_templated_page("x", f"{ARTICLE_TEXT}</div><div>updated"),
        ),
        ("http://a.test/2/print", make_templated_page("x", ARTICLE_TEXT)),
        ("http://a.test/3", make_templated_page("x", "last")),
    ]
    assert extracted(spark, pages) == [
        "first",
        ARTICLE_TEXT,
        f"{ARTICLE_TEXT}\nupdated",
        ARTICLE_TEXT,
        "last",
    ]


def test_keeps_article_paragraphs_shared_with_neighbour(spark):
    page = "<article><p>Both say this.</p><p>{}</p><div>Tell a friend</div></article>"
    texts = extracted(spark, [(f"http://a.test/{i}", page.format(i)) for i in range(2)])
    assert texts == ["Both say this.\n0", "Both say this.\n1"]


def test_long_pages_are_not_truncated(spark):
    articles = [[f"{page} line {i}" for i in range(30_000)] for page in "ab"]
    pages = [
        (f"http://a.test/{lines[0]}", make_templated_page("x", "<br>".join(lines)))
        for lines in articles
    ]
    assert extracted(spark, pages) == ["\n".join(article) for article in articles]


@pytest.mark.parametrize(
    "piece", ["<a ", "<", "<!--", "<a b='", "<script ", "</p>", "<li><b>"]
)
def test_pathological_markup_parses_in_linear_time(piece):
    extract_text_lines(piece * 100_000)


@given(
    st.lists(
        st.sampled_from("<p> </p> <li> </div> <nav> </nav> <a> <svg/> < > x &".split())
    )
)
def test_extracted_lines_are_trimmed_and_non_empty(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_text_lines(" ".join(fragments))[1]
    )


def test_query_returns_exact_article_text(spark, sample_dir):
    def extract_article(page):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        return "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )

    pages = collect_by_id(read_pages(spark, sample_dir), "html")
    actual = {
        row.page_id: (row.text, row.n_chars)
        for row in extract_page_texts(spark, sample_dir).collect()
    }
    assert actual == {
        page_id: (extract_article(page), len(extract_article(page)))
        for page_id, page in pages.items()
    }
