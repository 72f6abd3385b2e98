"""Evaluate URLs against allowlists and blocklists of any size.

Each URL is expanded into *expressions*: a suffix of its host followed by a prefix of its path.
These are equi-joined to the rules on the first four bytes of their SHA-256. The full digest then
confirms each match, and precedence selects one rule. Suffixes and prefixes are generated only in
the sizes found among the rules, so the work per URL does not grow with the number of rules.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.expressions import ascii_lower, null_to_empty
from statmill.llm.joins import join_lookup
from statmill.storage.scratch import materialize

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
PREFIX_BYTES = 4


class _RuleSizes(NamedTuple):
    """Distinct host label counts and path lengths. The longest rule bounds the size of each list."""

    host_labels: list[int]
    folder_lengths: list[int]
    other_lengths: list[int]


def evaluate_urls(
    pages: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The host of a ``url`` runs from its first ``://`` to a ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to a ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's; a null path is treated as empty. The longest rule takes
    precedence, with ties going to a block, then to the longer host. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Rules without a host are ignored, and a verdict other than
    allow or block raises ``ValueError``. Duplicate pages are preserved, rules are deduplicated, and
    empty input returns no rows.
    """
    evaluated_df = _apply_rules(pages.select("page_id", "url"), rules_df, default)
    return evaluated_df.select("page_id", "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame, rules_df: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of ``pages`` that ``evaluate_urls`` allows."""
    evaluated_df = _apply_rules(
        pages.select("url", F.struct("*").alias("page")), rules_df, default
    )
    return evaluated_df.filter(F.col("verdict") == ALLOW).select("page.*")


def _apply_rules(pages: DataFrame, rules_df: DataFrame, default: str) -> DataFrame:
    rules_df = materialize(_deduplicate_rules(rules_df))
    sizes = _collect_rule_sizes(rules_df)
    url = null_to_empty("url")
    # Only the host suffix (site) and path prefix (head) affect matching, so evaluate each pair once.
    pages = pages.withColumns(
        {
            "host": ascii_lower(F.regexp_extract(url, URL_PARTS_PATTERN, 1)),
            "path": F.regexp_extract(url, URL_PARTS_PATTERN, 2),
        }
    ).withColumns(
        {
            "site": F.substring_index("host", ".", -max(sizes.host_labels, default=0)),
            "head": F.substring(
                "path", 1, max([0, *sizes.folder_lengths, *sizes.other_lengths])
            ),
        }
    )
    best_matches_df = _find_best_matching_rules(
        pages.select("site", "head").distinct(), rules_df, sizes
    )
    evaluated_df = join_lookup(
        pages, best_matches_df, ["site", "head"], "left", spread="url"
    )
    return evaluated_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def _deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    return (
        rules_df.filter(F.col("host") != "")
        .groupBy(
            ascii_lower(F.col("host")).alias("host"),
            null_to_empty("path").alias("path"),
        )
        .agg(
            F.max("verdict").alias("verdict"),
            F.bool_and(null_to_empty("verdict").isin(ALLOW, BLOCK)).alias("valid"),
        )
    )


def _collect_rule_sizes(rules_df: DataFrame) -> _RuleSizes:
    is_folder = F.col("path").endswith("/")
    length = F.length("path")
    num_invalid, *sizes = rules_df.agg(
        F.count_if(~F.col("valid")),
        F.collect_set(F.size(F.split("host", r"\."))),
        F.collect_set(F.when(is_folder, length)),
        F.collect_set(F.when(~is_folder, length)),
    ).first()
    if num_invalid:
        raise ValueError(
            f"{num_invalid} rules have a verdict other than {ALLOW} or {BLOCK}."
        )
    return _RuleSizes(*map(sorted, sizes))


def _find_best_matching_rules(
    url_keys_df: DataFrame, rules_df: DataFrame, sizes: _RuleSizes
) -> DataFrame:
    def int_array(values: list[int]) -> Column:
        return F.lit(values).cast("array<int>")

    labels = F.split("site", r"\.")
    head = F.col("head")
    host_suffixes = F.transform(
        F.filter(int_array(sizes.host_labels), lambda count: count <= F.size(labels)),
        lambda count: F.array_join(F.slice(labels, -count, count), "."),
    )
    prefix_lengths = F.concat(
        F.filter(
            int_array(sizes.folder_lengths),
            lambda length: F.substring(head, length, 1) == "/",
        ),
        F.filter(
            int_array(sizes.other_lengths), lambda length: length <= F.length(head)
        ),
    )
    expressions_df = _with_digest(
        url_keys_df.withColumn("host", F.explode(host_suffixes)).withColumn(
            "path",
            F.explode(F.transform(prefix_lengths, lambda length: F.left(head, length))),
        )
    )

    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), "verdict", F.length("host"), rule.alias("rule"), "digest"
    )
    lookup_df = (
        _with_digest(rules_df)
        .groupBy("prefix")
        .agg(F.collect_list(precedence).alias("rules"))
    )
    digest_matches = F.filter(
        "rules", lambda candidate: candidate["digest"] == F.col("digest")
    )
    return (
        join_lookup(
            expressions_df, lookup_df, ["prefix"], spread=F.struct("site", "head")
        )
        .select("site", "head", F.explode(digest_matches).alias("match"))
        .groupBy("site", "head")
        .agg(F.max("match").alias("match"))
        .select("site", "head", "match.rule", "match.verdict")
    )


def _with_digest(df: DataFrame) -> DataFrame:
    # "#" is a safe delimiter because it never appears in a URL's host or path.
    digest = F.sha2(F.concat_ws("#", "host", "path"), 256)
    prefix = F.conv(F.substring("digest", 1, 2 * PREFIX_BYTES), 16, 10).cast("bigint")
    return df.withColumn("digest", digest).withColumn("prefix", prefix)
