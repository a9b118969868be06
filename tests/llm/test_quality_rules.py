"""Tests for text metrics against a Python reference, and for rule ordering and verdicts."""

import random
from collections import Counter

from pyspark.sql.functions import assert_true, repeat, sha2

from carelake.llm import quality_rules as rules
from carelake.llm.queries import judge_quality
from carelake.llm.tables import read_documents
from tests.helpers import physical_plan
from tests.llm.helpers import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WORDS = generate_text("clean", 60).split()
# Synthetic low-quality texts, keyed by the single rule each one fails.
LOW_QUALITY_TEXTS = {
    "too_short": " ".join(WORDS[:9]),
    "repetitive": " ".join(WORDS + WORDS[:12]),
    "symbols": "$$$ ".join(WORDS),
    "capitals": " ".join(WORDS).upper(),
    "digits": " ".join(str(7**n) for n in range(5, 30)),
    "stutter": " ".join(f"{word} {word}" for word in WORDS),
    "duplicate_lines": "".join(f"{word}\nmenu\nhome\n" for word in WORDS),
    "bullet_lines": "".join(f"• {word} {word[::-1]}\n" for word in WORDS),
    "cut_off_lines": "...\n".join(WORDS),
    "encoded_data": " ".join([*WORDS, "aGVsbG8g" * 200]),
    "broken_encoding": "\ufffd ".join(WORDS),
    "placeholder": " ".join(["Lorem ipsum dolor", *WORDS]),
}


def measures(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.split()]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    word_chars, n_symbols = len(b"".join(words).decode()), sum(
        map(data.count, b"#*$%&|<>")
    )
    return (
        len(words),
        word_chars,
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_python_reference(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "b ", "a\n", "b\n", "\n", "é* ", " \n"]
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        generate_text(1, 60_000),
        "x " * 60_000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    rows = (
        rules.with_text_metrics(documents(spark, texts))
        .select("doc_id", *METRIC_COLUMNS)
        .collect()
    )
    assert {row.doc_id: row[1:] for row in rows} == dict(
        enumerate(map(measures, texts))
    )


def test_each_rule_rejects_its_low_quality_text_and_clean_texts_pass(spark):
    clean_texts = [
        " ".join(WORDS[:10]),
        f"NASA paid $5 & 3% in 2024... {generate_text(2, 40)}\n- a\n- b",
    ]
    docs = documents(spark, [*LOW_QUALITY_TEXTS.values(), None, *clean_texts])
    expected = [*LOW_QUALITY_TEXTS, "too_short", None, None]
    assert set(LOW_QUALITY_TEXTS) == {rule.name for rule in rules.DEFAULT_RULES}
    assert collect_by_id(rules.with_verdict(docs), "rejected_by") == dict(
        enumerate(expected)
    )
    assert sorted(
        collect_by_id(rules.drop_low_quality(docs), "text").values()
    ) == sorted(clean_texts)


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def is_odd(text):
        return text.endswith("1")

    def is_odd_slow(text):
        return (sha2(repeat(text, 3000), 512) != "") & is_odd(text)

    candidates = [
        rules.Rule("slow and idle", lambda text: sha2(repeat(text, 3000), 512) == ""),
        rules.Rule("slow", is_odd_slow),
        rules.Rule("quick", is_odd),
    ]
    docs = documents(spark, [f"{generate_text(n, 80)} {n % 2}" for n in range(200)])
    estimates = rules.estimate_rules(docs, candidates)
    assert [estimate.rule.name for estimate in estimates] == [
        "quick",
        "slow",
        "slow and idle",
    ]
    assert estimates[0].rejected_share == 0.5


def test_rule_evaluation_short_circuits_on_first_rejection(spark):
    raising_rule = rules.Rule("trap", lambda text: assert_true(text != "x").isNotNull())
    verdict = rules.first_failed_rule(
        [rules.Rule("is x", lambda text: text == "x"), raising_rule]
    )
    assert collect_by_id(
        documents(spark, "xy").withColumn("rule", verdict), "rule"
    ) == {0: "is x", 1: None}


def test_word_list_rule_matches_whole_words_case_insensitively(spark):
    docs = documents(spark, ["Spam, SPAM!", "spam once", "spammer spamming"])
    result_df = rules.with_verdict(
        docs, [rules.word_list_rule("spam", ["spam"], at_least=2)]
    )
    assert collect_by_id(result_df, "rejected_by") == {0: "spam", 1: None, 2: None}


def test_query_uses_no_python_udfs_and_matches_labels(spark, sample_dir):
    result_df = judge_quality(spark, sample_dir)
    texts = collect_by_id(read_documents(spark, sample_dir), "text")
    assert not any(
        keyword in physical_plan(result_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    rows = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in texts.items():
        n_words, *_, n_repeated = expected = measures(text)
        assert rows[doc_id][1:7] == (
            *expected,
            n_words < 10 or 100 * n_repeated > 20 * n_words,
        )
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)
    labels = collect_by_id(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "quality"
    )
    matches = [
        rows[doc_id].kept == bool(label)
        for doc_id, label in labels.items()
        if not rows[doc_id].base_failed
    ]
    assert sum(matches) >= 0.99 * len(matches)
