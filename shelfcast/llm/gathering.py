"""Size-bounded collection of corpus data to the driver, by top-k or by stratified sampling."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.errors import TrainingError
from shelfcast.llm.text import null_to_empty


def collect_most_frequent(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the top `limit` rows at most, sorted by `n` descending and then the first column.

    If a tie spans the cutoff, all tied rows are excluded. `counts` is read twice, so it should be
    materialized.
    """
    histogram = counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit)
    total_rows, min_frequency = 0, None
    for frequency, n_rows in histogram.collect():
        total_rows += n_rows
        if total_rows > limit:
            break
        min_frequency = frequency
    is_frequent = F.lit(False) if min_frequency is None else F.col("n") >= min_frequency
    sort_keys = [("n", "descending"), (counts.columns[0], "ascending")]
    return counts.filter(is_frequent).toArrow().sort_by(sort_keys)


def filter_less_frequent(counts: DataFrame, top: pa.Table) -> DataFrame:
    """Return the rows `collect_most_frequent` excluded from `top`, including ties at the cutoff."""
    return counts.filter(F.col("n") < top["n"][-1].as_py()) if len(top) else counts


def collect_stratified_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[bytes], list]:
    """Sample distinct, untruncated texts and their labels from `text, label` rows.

    `max_rows` and `max_bytes` are split equally across labels, and unlabelled rows are skipped.
    Sampling is based on a hash of the text, so row order and duplicates have little effect.
    """
    text = null_to_empty("text").cast("binary")
    rows = examples.filter(F.col("label").isNotNull()).select(
        "label",
        text.alias("text"),
        F.length(text).alias("size"),
        F.xxhash64(text).alias("lot"),
    )
    label_counts = (
        rows.groupBy("label")
        .agg(F.approx_count_distinct("lot"))
        .limit(max_rows + 1)
        .collect()
    )
    if not label_counts:
        return [], []
    if len(label_counts) > max_rows:
        raise TrainingError(
            f"there are more labels than the {max_rows} rows of the sample"
        )
    row_quota = max_rows // len(label_counts)
    byte_quota = max_bytes // len(label_counts)

    # Downsample each label to about twice its quota during the scan to avoid ranking all its rows.
    fractions = F.create_map(
        *[F.lit(x) for label, n in label_counts for x in (label, 2 * row_quota / n)]
    )
    candidates = rows.filter(
        F.pmod("lot", F.lit(1 << 52)) / (1 << 52) < fractions[F.col("label")]
    )
    label_window = Window.partitionBy("label").orderBy("lot")
    sample = (
        candidates.filter(F.col("size") <= byte_quota)
        .dropDuplicates(["label", "lot"])
        .withColumns(
            {
                "n": F.row_number().over(label_window),
                "bytes": F.sum("size").over(label_window),
            }
        )
        .filter((F.col("n") <= row_quota) & (F.col("bytes") <= byte_quota))
        .select("lot", "label", "text")
        .toArrow()
        .sort_by([("lot", "ascending"), ("label", "ascending")])
    )
    return sample["text"].to_pylist(), sample["label"].to_pylist()
