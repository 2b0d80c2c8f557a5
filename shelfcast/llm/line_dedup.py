"""Deduplicate boilerplate lines across documents, such as menus, footers and licence notices.

Detection shuffles no text. Each long line is reduced to a 128-bit hash, document key and position.
These rows are range-partitioned by hash and sorted by document and position, so a single pass sees
the document that keeps each line first. The result is a compressed keep bitmap per document, which
`apply_bitmaps` applies to the text on demand. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.text import (
    WHITESPACE,
    WORD_PATTERN,
    ascii_lower,
    wrap_in_struct,
    add_optimizer_barrier,
    join_by_key,
    null_to_empty,
    row_key,
)
from shelfcast.operators.joins import split_by_bloom_filter
from shelfcast.sources.scratch import materialize, releasing_scratch

_HASH_COLUMNS = ["hash_high", "hash_low"]
_KEEP_ALL_MASK = -1


@releasing_scratch
def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Return `key, keep` for each document that has lines to drop.

    Lines are compared after trimming whitespace and lower-casing A-Z. A line of at least
    `min_chars` code points that appears in at least `min_docs` documents is kept only in the
    document with the highest id, where all its occurrences are retained. Rows with the same id
    count as one document, as do all rows with a null id, which rank lowest.

    `keep` maps each 64-line block to a bitmask in which set bits mark retained lines. Blocks with
    no dropped lines are omitted, so bitmap size scales with dropped lines rather than text length.
    """
    lines = materialize(_hash_lines(docs, min_chars))
    doc_id = F.col("key.doc_id")

    # Salt lines too frequent for one partition, and join in their precomputed document stats.
    partitioned = (
        lines.join(F.broadcast(_find_skewed_lines(lines)), _HASH_COLUMNS, "left")
        .withColumn(
            "part", F.when(F.col("wide").isNotNull(), F.xxhash64("key", "position"))
        )
        .repartitionByRange(*_HASH_COLUMNS, "part")
    )
    line_window = Window.partitionBy(*_HASH_COLUMNS, "part")
    running_window = line_window.orderBy(doc_id.desc(), "position").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ranked = partitioned.withColumn(
        "first_holder", F.first(doc_id).over(running_window)
    ).withColumn(
        "holders_so_far", F.dense_rank().over(line_window.orderBy(doc_id.desc()))
    )
    dropped = ranked.withColumns(
        {
            "first_holder": F.coalesce("wide.first_holder", "first_holder"),
            "n_holders": F.coalesce(
                "wide.n_holders", F.max("holders_so_far").over(line_window)
            ),
        }
    ).filter(
        (F.col("n_holders") >= min_docs) & ~doc_id.eqNullSafe(F.col("first_holder"))
    )

    keep_bits = F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, position % 64)")))
    blocks = dropped.groupBy(
        "key", _bitmap_block_index(F.col("position")).alias("block")
    ).agg(keep_bits.alias("bits"))
    entries = F.sort_array(F.collect_list(F.struct("block", "bits")))
    return blocks.groupBy("key").agg(F.map_from_entries(entries).alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each input row as a `row` struct, with `n_lines`, `n_dropped` and `kept_text`.

    A null or empty text counts as one empty line. `kept_text` is empty if every line is dropped.
    There is no limit on lines per text, duplicate rows have the same lines dropped, and empty input
    returns no rows.
    """
    lines = F.split(null_to_empty("row.text"), "\n")
    block_indices = F.sequence(F.lit(0), _bitmap_block_index(F.size("lines")))
    dense_bitmap = F.transform(
        block_indices,
        lambda block: F.coalesce(
            F.try_element_at("keep", block), F.lit(_KEEP_ALL_MASK)
        ),
    )
    # Prefilter with a Bloom filter so that only texts that may have a bitmap are shuffled.
    candidates, unaffected = split_by_bloom_filter(
        wrap_in_struct(docs, row_key()), bitmaps, ["key"]
    )
    with_bitmaps = add_optimizer_barrier(
        join_by_key(candidates, bitmaps, "left")
        .unionByName(unaffected, allowMissingColumns=True)
        .select("row", "keep", lines.alias("lines"))
        .select("row", "lines", dense_bitmap.alias("bits"))
    )
    kept_lines = F.filter(
        "lines",
        lambda _, i: F.getbit(F.get("bits", _bitmap_block_index(i)), i % 64) == 1,
    )
    return with_bitmaps.select(
        "row", F.size("lines").alias("n_lines"), kept_lines.alias("kept")
    ).select(
        "row",
        F.col("n_lines").cast("bigint"),
        (F.col("n_lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
        F.array_join("kept", "\n").alias("kept_text"),
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Remove duplicate lines per `keep_bitmaps`, dropping documents this leaves with no words."""
    deduplicated = add_optimizer_barrier(
        apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    )
    is_unchanged = F.col("n_dropped") == 0
    text = F.when(is_unchanged, F.col("row.text")).otherwise(F.col("kept_text"))
    return (
        deduplicated.filter(is_unchanged | F.col("kept_text").rlike(WORD_PATTERN))
        .select(F.col("row").withField("text", text).alias("row"))
        .select("row.*")
    )


def _bitmap_block_index(position: Column) -> Column:
    return F.shiftright(position, 6)


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    lines = docs.select(row_key(), null_to_empty("text").alias("text")).select(
        "key", F.posexplode(F.split("text", "\n")).alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
    long_lines = add_optimizer_barrier(trimmed).filter(F.length("line") >= min_chars)
    return long_lines.withColumn("line", ascii_lower(F.col("line"))).select(
        F.xxhash64("line").alias("hash_high"),
        F.xxhash64(F.lit(1), "line").alias("hash_low"),
        "key",
        "position",
    )


def _find_skewed_lines(lines: DataFrame) -> DataFrame:
    """Return the max document id and document count for lines that could fill half a partition.

    Any such line must fall on one of the hash quantiles, which gives at most four candidates per
    partition. Their rows are pre-aggregated map-side, so only the aggregates are shuffled.
    """
    n_quantiles = 4 * int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Quantiles are doubles, which represent the top 52 bits of a hash exactly.
    with_prefix = lines.withColumn("place", F.shiftright("hash_high", 12))
    quantiles = with_prefix.approxQuantile(
        "place", [i / n_quantiles for i in range(n_quantiles)], 0.5 / n_quantiles
    )
    doc_stats = F.struct(
        F.max("key.doc_id").alias("first_holder"),
        F.count_distinct(F.struct("key.doc_id")).alias("n_holders"),
    )
    is_quantile = F.col("place").isin(sorted({int(quantile) for quantile in quantiles}))
    return (
        with_prefix.filter(is_quantile)
        .groupBy(*_HASH_COLUMNS)
        .agg(doc_stats.alias("wide"))
    )
