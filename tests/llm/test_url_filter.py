"""Test the trie-based URL filter and its join fallback against a linear scan of the rules."""

import random

import pytest

from carelake.llm.queries import URL_RULES, judge_urls
from carelake.llm.url_filter import RULE_SCHEMA, with_url_verdict
from carelake.session import create_local_dataframe
from tests.helpers import collect_sorted_rows
from tests.llm.helpers import run_sql_file


def run_url_filter(spark, urls, rules, **options):
    pages = create_local_dataframe(spark, [[url] for url in urls], "url string")
    result_df = with_url_verdict(
        pages, create_local_dataframe(spark, rules, RULE_SCHEMA), **options
    )
    return {row.url: row[1:] for row in result_df.collect()}


def test_longest_matching_rule_takes_precedence(spark, join_strategy):
    rng = random.Random(8)

    def generate_host_and_path(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/ab", "/b.a"], k=rng.randint(0, max_segments))
        )

    def find_longest_match(host, path):
        matches = [
            (len(domain + path_prefix), verdict, domain + path_prefix)
            for verdict, domain, path_prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        return host, path, rule, verdict

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(120)
    ]
    expected = {
        f"http://{h}{p}?q=/a": find_longest_match(h, p)
        for h, p in (generate_host_and_path(4) for _ in range(2000))
    }
    assert run_url_filter(spark, expected, rules, default="block") == expected


def test_edge_case_urls_yield_expected_parts_and_verdicts(spark, join_strategy):
    expected = {
        None: ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://É.Example.COM/en/#a": (
            "É.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://a.net:80/es/\nb://c": ("a.net:80", "/es/\nb://c", None, "allow"),
        f"http://{'a.' * 9999}net{'/fr' * 9999}": (
            ("a." * 9999 + "net", "/fr" * 9999, "net/fr/", "block")
        ),
    }
    assert run_url_filter(spark, expected, URL_RULES, bare_hosts=False) == expected


def test_userinfo_and_port_do_not_bypass_rules(spark):
    url = "http://me@bad.test.:8080"
    assert run_url_filter(spark, [url], [("block", "BAD.test", None)])[url][2:] == (
        "bad.test",
        "block",
    )


def test_default_verdict_applies_without_rules(spark):
    assert run_url_filter(spark, ["http://a/"], []) == {
        "http://a/": ("a", "/", None, "allow")
    }


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), (None, "a", "/"), ("block", None, "/")]
)
def test_invalid_rule_raises(spark, rule):
    with pytest.raises(ValueError, match="needs a host"):
        run_url_filter(spark, [], [rule])


def test_query_matches_reference_sql(spark, sample_dir):
    assert collect_sorted_rows(judge_urls(spark, sample_dir)) == run_sql_file(
        "longest_url_rule.sql", sample_dir
    )
