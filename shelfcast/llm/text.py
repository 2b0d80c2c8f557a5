"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word delimiters, and the regular expression that matches a single word.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def row_key() -> Column:
    """Build a document's join key: its id, plus a hash to distinguish texts with the same id.

    Keys sort by id and match in joins even when the id is null.
    """
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(null_to_empty("text")).alias("text_hash")).alias(
        "key"
    )


def wrap_in_struct(df: DataFrame, *columns: Column) -> DataFrame:
    """Select `columns` alongside a `row` struct that nests the input to avoid name collisions."""
    return df.select(F.struct("*").alias("row"), *columns)


def join_by_key(texts: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join text rows to a narrow lookup with one row per `key`, always using a shuffle hash join.

    The lookup grows with the corpus, so it is never broadcast. Each task builds a hash table from
    its lookup partition and streams the text rows without sorting or spilling them.
    """
    return texts.join(lookup.hint("shuffle_hash"), "key", how)


def add_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Pass the rows unchanged through a generator, which acts as an optimiser barrier.

    Otherwise, Catalyst would inline each column's expression into every downstream filter and lambda.
    """
    return df.select(F.inline(F.array(F.struct("*"))))
