"""Apply quality rules to documents and block hosts with high failure rates.

Each host's failure rate is shrunk towards the mean using a beta prior fitted across all hosts, so
a few bad pages do not block a small host. Only built-in functions are used, and text metrics are
computed within each row.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmill.llm.expressions import bind, null_to_empty
from statmill.llm.joins import join_lookup
from statmill.storage.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SYMBOL_PATTERN = r"[^#*$%&|<>]+"
WINDOW_WORDS = 3
POSITION_BITS = 31
# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_WEIGHT, MAX_PRIOR_WEIGHT = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the rest only affect host blocking."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta prior on failure rates, defined by its mean and effective sample size in documents."""

    mean: float
    weight: float


def evaluate_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, metrics, ``base_failed``, ``kept`` and failure reasons for each row.

    Words are delimited by ASCII whitespace. The metrics are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words covered by a repeated trigram). A document is kept unless it is too
    short, too repetitive, or from a host whose smoothed ``host_failure_rate`` is too high.

    Null or empty text has no words and fails. A null ``host`` has no rate and is never blocked.
    Duplicate rows are counted and returned individually. Empty input produces empty output.
    """
    metrics = materialize(_with_failures(_compute_metrics(docs, host), rules))
    hosts = evaluate_hosts(metrics, rules.max_host_failure_rate)
    host_verdicts = hosts.select("host", "host_failure_rate", "host_blocked")
    joined = join_lookup(metrics, host_verdicts, ["host"], "left", spread="doc_id")
    return joined.fillna({"host_blocked": False}).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        "base_failed",
        F.expr("NOT (base_failed OR host_blocked)").alias("kept"),
        *("failed_rules", "host", "host_failure_rate", "host_blocked"),
    )


def evaluate_hosts(evaluated_docs: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each ``host``'s smoothed rate of ``failed_rules`` and flag those above the limit."""
    n_failed = F.count_if(F.col("failed_rules") != "")
    hosts = materialize(
        evaluated_docs.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("n_docs"), n_failed.alias("n_failed"))
    )
    prior = fit_prior(hosts)
    rate = (F.col("n_failed") + prior.mean * prior.weight) / (
        F.col("n_docs") + prior.weight
    )
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_blocked": rate > max_failure_rate}
    )


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial to ``n_failed`` out of ``n_docs`` using the method of moments.

    Hosts are weighted equally so that a large host cannot dominate the prior. The more the variance
    of their rates exceeds sampling noise, the lower the prior's weight.
    """
    rate = F.col("n_failed") / F.col("n_docs")
    moments = hosts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n_docs"))
    ).first()
    mean, variance, mean_inverse_size = (moment or 0.0 for moment in moments)
    bernoulli_var = mean * (1 - mean)
    excess_var = variance - bernoulli_var * mean_inverse_size
    weight = (
        (bernoulli_var - variance) / excess_var if excess_var > 0 else MAX_PRIOR_WEIGHT
    )
    return BetaPrior(mean, min(max(weight, MIN_PRIOR_WEIGHT), MAX_PRIOR_WEIGHT))


def _compute_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    text = null_to_empty("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        "doc_id",
        (F.col(host) if isinstance(host, str) else host).alias("host"),
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        F.regexp_replace(text, NON_SYMBOL_PATTERN, "").alias("symbols"),
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length("symbols"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": bind(words, _count_repeat_words),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(value.cast("bigint").alias(name) for name, value in metrics.items()),
    )


def _count_repeat_words(words: Column) -> Column:
    """Count words in repeated n-grams, sorting hashes to find candidates before comparing text."""
    position_mask = (1 << POSITION_BITS) - 1

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(WINDOW_WORDS)]

    def encode_entry(pos: Column) -> Column:
        return (
            F.xxhash64(*get_ngram(pos))
            .bitwiseAND(~position_mask)
            .bitwiseOR(pos.cast("bigint"))
        )

    def decode_entry(entry: Column) -> Column:
        pos = entry.bitwiseAND(position_mask).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("words"), pos.alias("place")
        )

    positions = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = _filter_duplicate_entries(
        F.transform(positions, encode_entry), lambda e: F.shiftright(e, POSITION_BITS)
    )
    repeats = _filter_duplicate_entries(
        F.transform(candidates, decode_entry), lambda e: e["words"]
    )["place"]
    covered = F.flatten(
        F.transform(repeats, lambda pos: F.sequence(pos, pos + (WINDOW_WORDS - 1)))
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep entries whose ``key`` occurs more than once. It must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                key(F.get(sorted_entries, i - 1)), key(F.get(sorted_entries, i + 1))
            ),
        )

    return bind(F.sort_array(entries), keep_adjacent_duplicates)


def _with_failures(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    n_words = F.col("n_words")
    min_length, max_length = rules.mean_word_length
    failures = {
        "short": n_words < rules.min_words,
        "repetitive": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "duplicate_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    failed_rules = (F.when(failed, name) for name, failed in failures.items())
    return metrics.withColumns(
        {
            "base_failed": failures["short"] | failures["repetitive"],
            "failed_rules": F.concat_ws(",", *failed_rules),
        }
    )
