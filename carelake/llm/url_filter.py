"""Allow or block URLs by the longest matching rule, looked up in a broadcast trie.

The trie indexes host labels from right to left, followed by path segments, so lookups stay cheap
regardless of the rule count and pages are not shuffled. Rule sets that are too large to broadcast
fall back to a join on the same labels and segments.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    least,
    length,
    lit,
    regexp_replace,
    size,
    split,
    startswith,
    struct,
    udf,
    zeroifnull,
)

from carelake.functions.text import ascii_lower
from carelake.llm.expressions import indexes, null_to_empty, url_host, url_path
from carelake.llm.rows import with_struct_fields, with_lookup_columns
from carelake.operators.joins import fits_broadcast
from carelake.session import materialize, materialize_with_metrics

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")
ROOT = 0


class Trie(NamedTuple):
    """A URL rule trie with integer node IDs.

    Each edge is a host label or a path segment with its trailing slash. A rule is stored at the
    node of its last complete segment, keyed by the remainder of its path.
    """

    children: dict[tuple[int, str], int]
    rules: dict[int, dict[str, tuple[int, str, str]]]

    @classmethod
    def of(cls, rules: Iterable[tuple[str, str, str]]) -> "Trie":
        trie = cls({}, {})
        for verdict, host, path in sorted(rules):
            *segments, remainder = path.split("/")
            node = ROOT
            for edge in [
                *reversed(host.split(".")),
                *(f"{segment}/" for segment in segments),
            ]:
                node = trie.children.setdefault((node, edge), len(trie.children) + 1)
            trie.rules.setdefault(node, {})[remainder] = (
                len(host + path),
                verdict,
                host + path,
            )
        return trie

    def longest_match(self, host: str, path: str) -> tuple[int, str, str] | None:
        """Return the length, verdict and text of the longest matching rule, or None."""
        matches, host_node = [], ROOT
        for label in reversed(host.split(".")):
            if (host_node := self.children.get((host_node, label))) is None:
                break
            node = host_node
            for segment in path.split("/"):
                rules = self.rules.get(node, {})
                if len(rules) < len(segment):
                    matches += [
                        rule
                        for prefix, rule in rules.items()
                        if segment.startswith(prefix)
                    ]
                else:
                    matches += filter(
                        None, (rules.get(segment[:n]) for n in range(len(segment) + 1))
                    )
                if (node := self.children.get((node, f"{segment}/"))) is None:
                    break
        return max(matches, default=None)


def with_url_verdict(
    pages: DataFrame, rules: DataFrame, default: str = "allow", bare_hosts: bool = True
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains when its path is a
    prefix of the URL path; a null or empty path matches every path. The longest rule takes
    precedence, with ties resolved as block. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    ``bare_hosts`` strips the userinfo, port and trailing dot from the host so that they cannot be
    used to bypass a rule. A URL that is null or lacks ``://`` has an empty host and path and
    matches no rule.
    """
    rules = rules.select(
        "verdict", ascii_lower(null_to_empty("host")), null_to_empty("path")
    )
    rules = rules.toDF("verdict", "host", "path")
    is_valid = col("verdict").isin(*VERDICTS) & (col("host") != "")
    rules, metrics = materialize_with_metrics(
        rules,
        invalid=count("*") - count_if(is_valid),
        is_small=fits_broadcast(rules),
        labels=zeroifnull(F.max(size(split("host", r"\.")))),
        segments=zeroifnull(F.max(size(split("path", "/")))),
    )
    if metrics["invalid"] or default not in VERDICTS:
        raise ValueError(
            f"A rule needs a host, and a verdict must be one of {VERDICTS}"
        )

    host = url_host(null_to_empty("url"))
    if bare_hosts:
        host = regexp_replace(host, r"^.*@|\.?(?::\d*)?\z", "")
    parsed_df = pages.withColumns(
        {"host": host, "path": url_path(null_to_empty("url"))}
    )

    def build_verdict_columns(match: Column) -> dict[str, Column]:
        return {
            "rule": match["rule"],
            "verdict": coalesce(match["verdict"], lit(default)),
        }

    if not metrics["is_small"]:
        matches = _join_rules(parsed_df, rules, metrics["labels"], metrics["segments"])
        return with_lookup_columns(
            parsed_df, struct("host", "path"), matches, build_verdict_columns
        )
    broadcast_trie = pages.sparkSession.sparkContext.broadcast(
        tuple(Trie.of(rules.collect()))
    )

    @udf("rule string, verdict string", useArrow=True)
    def match_rule(host: str, path: str) -> tuple[str | None, str]:
        _, verdict, rule = Trie(*broadcast_trie.value).longest_match(host, path) or (
            0,
            default,
            None,
        )
        return rule, verdict

    return with_struct_fields(parsed_df, match_rule("host", "path"))


def _join_rules(
    urls: DataFrame, rules: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Find the longest matching rule per ``key`` (host, path) by joining on its trie nodes."""

    def part_indexes(column: str, separator: str, max_parts: int) -> Column:
        return indexes(least(size(split(column, f"[{separator}]")), lit(max_parts)))

    url_nodes = (
        urls.select("host", "path")
        .distinct()
        .withColumn("dots", explode(part_indexes("host", ".", max_labels)))
        .withColumn("depth", explode(part_indexes("path", "/", max_segments)))
        .selectExpr(
            "struct(host, path) AS key",
            "substring_index(host, '.', -1 - dots) AS host",
            "depth",
            "substring_index(path, '/', depth) AS folder",
        )
    )
    rule_nodes = rules.withColumn("depth", size(split("path", "/")) - 1)
    rule_nodes = rule_nodes.withColumn(
        "folder", expr("substring_index(path, '/', depth)")
    )
    rule = concat("host", "path")
    best_match = F.max(
        struct(length(rule).alias("length"), "verdict", rule.alias("rule"))
    )
    matches = url_nodes.join(rule_nodes.hint("merge"), ["host", "depth", "folder"])
    matches = matches.filter(startswith("key.path", "path"))
    return materialize(
        matches.groupBy("key").agg(best_match.alias("best")).select("key", "best.*")
    )
