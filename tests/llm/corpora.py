"""Small synthetic text corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SYLLABLES = "ka lo mi ren tu sha vek dor an is ol pre qua zen ith bur".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id bigint, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' output or internal columns."""
    internal_names = (
        "row",
        "key",
        "size",
        "label",
        "lines",
        "words",
        "n",
        "hash",
        "owner",
        "row_pos",
    )
    return df.withColumns({name: F.lit("extra") for name in (*internal_names, *names)})


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return null, empty, blank, non-ASCII and huge texts, a duplicate row, and reused and null IDs."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "É ΣΑΣ 中文 😀\u00a0x",
        generate_text(1, 30_000),
        "y" * 20_000,
    ]
    duplicate_rows = [(first_id + 10, generate_text(2, 60))] * 2
    duplicate_id_rows = [
        (first_id + 11, generate_text(3, 60)),
        (first_id + 11, generate_text(4, 60)),
    ]
    return [
        *enumerate(texts, first_id),
        *duplicate_rows,
        *duplicate_id_rows,
        (None, generate_text(5, 60)),
    ]


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching `tests.support.to_sorted_tuples`."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
