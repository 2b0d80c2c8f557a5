"""Document quality rules, with failures recorded as a bitmask in a metrics table.

Scanning the text is the expensive step, so it happens once: `compute_quality_metrics` measures each
document and sets one bit per failed rule. A policy is a versioned mask over those bits. Applying a
policy, comparing two policies or measuring each rule's impact needs only the metrics table.
Everything uses built-in SQL functions, and only the reports shuffle (a few rows per task).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import (
    WORD_PATTERN,
    wrap_in_struct,
    add_optimizer_barrier,
    null_to_empty,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
)

# Failure condition per rule. Append only: a rule's position is its bit index in stored metrics.
RULES = {
    "too_short": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    "repeated_lines": "n_dup_lines >= 3 AND 100 * n_dup_lines > 30 * n_lines",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "too_long": "n_words > 100000",
}


def rule_mask(*names: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(name) for name in set(names))


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: tuple[str, ...]

    def breaches(self) -> Column:
        """Return `failed_bits` masked to the rules this policy enforces."""
        return F.col("failed_bits").bitwiseAND(rule_mask(*self.rules))

    def keeps(self) -> Column:
        return self.breaches() == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_words"))
CURRENT_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "word_length",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the `METRIC_COLUMNS` and `failed_bits` for each input row.

    Words are runs of non-whitespace characters, and blank lines are not counted. `n_dup_lines`
    counts lines that duplicate an earlier line, and `n_repeat_words` counts words in a trigram that
    occurs more than once in the text. Null or empty text has all-zero metrics and fails only
    `too_short`. Long text is not truncated. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    return _evaluate_rules(
        docs.select("doc_id", null_to_empty("text").alias("text")), "doc_id"
    )


def write_quality_metrics(docs: DataFrame, path: str) -> DataFrame:
    """Write the documents' quality metrics to a new Parquet directory and read them back."""
    metrics = compute_quality_metrics(docs)
    metrics.write.parquet(path)
    return docs.sparkSession.read.schema(metrics.schema).parquet(path)


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the policy's `kept` flag and `policy_version` to a metrics table."""
    return metrics.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, without a shuffle."""
    metrics = _evaluate_rules(
        wrap_in_struct(docs, null_to_empty("text").alias("text")), "row"
    )
    return metrics.filter(policy.keeps()).select("row.*")


def compute_rule_ablations(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Report each rule's impact, with one row per rule or no rows if `metrics` is empty.

    `n_failed` counts the documents that fail the rule. `n_decisive` counts those that also pass the
    rest of the policy, and `decisive_words` is their total word count. These documents would be
    kept if an `enforced` rule were disabled, or dropped if an unenforced rule were enabled.
    """
    rule_structs = [
        F.struct(F.lit(name).alias("rule"), _rule_mask_literal(name).alias("bit"))
        for name in RULES
    ]
    bit = F.col("bit")
    is_failed = F.col("failed_bits").bitwiseAND(bit) != 0
    is_decisive = is_failed & (policy.breaches().bitwiseAND(F.bitwise_not(bit)) == 0)
    return (
        _aggregate_failure_patterns(metrics)
        .select("*", F.inline(F.array(*rule_structs)))
        .groupBy(
            "rule", (bit.bitwiseAND(rule_mask(*policy.rules)) != 0).alias("enforced")
        )
        .agg(
            F.sum(F.col("n_docs") * is_failed.cast("int")).alias("n_failed"),
            F.sum(F.col("n_docs") * is_decisive.cast("int")).alias("n_decisive"),
            F.sum(F.col("n_words") * is_decisive.cast("int")).alias("decisive_words"),
        )
    )


def compare_policies(
    metrics: DataFrame, old_policy: QualityPolicy, new_policy: QualityPolicy
) -> DataFrame:
    """Count documents and words by outcome under two policies, with the OR of their failure bits."""
    return (
        _aggregate_failure_patterns(metrics)
        .groupBy(
            old_policy.keeps().alias("kept_before"),
            new_policy.keeps().alias("kept_after"),
        )
        .agg(
            F.sum("n_docs").alias("n_docs"),
            F.sum("n_words").alias("n_words"),
            F.bit_or("failed_bits").alias("failed_bits"),
        )
    )


def _aggregate_failure_patterns(metrics: DataFrame) -> DataFrame:
    agg_exprs = [F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")]
    return metrics.groupBy("failed_bits").agg(*agg_exprs)


def _rule_mask_literal(rule: str) -> Column:
    return F.lit(rule_mask(rule)).cast("bigint")


def _evaluate_rules(texts: DataFrame, passthrough_col: str) -> DataFrame:
    tokenized = texts.select(
        passthrough_col,
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).select(
        passthrough_col,
        F.size("words").alias("n_words"),
        F.array_join("words", "").alias("ink"),
        _sorted_trigrams(F.col("words")).alias("windows"),
        F.size("lines").alias("n_lines"),
        F.size(F.array_distinct("lines")).alias("n_distinct_lines"),
    )
    non_whitespace = F.col("ink")
    metric_exprs = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(non_whitespace),
        "n_symbols": _count_characters(non_whitespace, "#*$%&|<>"),
        "n_dup_lines": F.col("n_lines") - F.col("n_distinct_lines"),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.col("n_lines"),
        "n_letters": _count_characters(non_whitespace, r"\p{L}\p{M}"),
        "n_capitals": _count_characters(non_whitespace, r"\p{Lu}"),
    }
    metrics = tokenized.select(
        passthrough_col,
        *[metric_exprs[n].cast("bigint").alias(n) for n in METRIC_COLUMNS],
    )
    bits = [
        F.when(F.expr(condition), _rule_mask_literal(name)).otherwise(0)
        for name, condition in RULES.items()
    ]
    return add_optimizer_barrier(metrics).withColumn(
        "failed_bits", _bitwise_or_all(bits)
    )


def _bitwise_or_all(bits: Sequence[Column]) -> Column:
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _sorted_trigrams(words: Column) -> Column:
    """Return structs of word trigrams and their positions, sorted so duplicates are adjacent."""
    n_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    shifted = [F.slice(words, start, n_trigrams) for start in (1, 2, 3)]
    return F.sort_array(
        F.arrays_zip(*shifted, F.slice(F.sequence(F.lit(0), n_trigrams), 1, n_trigrams))
    )


def _count_repeated_words(trigrams: Column) -> Column:
    def equals_next(k: Column) -> Column:
        current = F.get(trigrams, k)
        following = F.get(trigrams, k + 1)
        # Compare the last word first, since adjacent sorted trigrams most often differ there.
        third_matches, second_matches, first_matches = (
            current[field] == following[field] for field in "210"
        )
        return third_matches & second_matches & first_matches

    def covered_positions(k: Column) -> Column:
        return F.array(
            *[
                F.get(trigrams, k + n)["3"] + offset
                for n in (0, 1)
                for offset in (0, 1, 2)
            ]
        )

    duplicate_indices = F.filter(F.sequence(F.lit(0), F.size(trigrams)), equals_next)
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, covered_positions)))
    )
