import random
from collections import defaultdict

import pytest

from shelfcast.llm.line_dedup import apply_bitmaps, drop_shared_lines, keep_bitmaps
from tests.llm.corpora import (
    ascii_lower,
    documents,
    in_order,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

FOOTER = "This footer stands under very many pages of one site"


def reference_line_dedup(rows, min_chars, min_docs):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(-1 if doc_id is None else doc_id)

    def should_keep(line, doc_id):
        doc_ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) < min_chars
            or len(doc_ids) < min_docs
            or doc_id == max(doc_ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(line, doc_id)]
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@pytest.mark.parametrize("min_chars, min_docs", [(40, 5), (1, 2)])
def test_line_dedup_matches_reference_implementation(spark, min_chars, min_docs):
    rng = random.Random(1)
    pool = [generate_text(n, rng.randint(3, 12)) for n in range(400)] + [FOOTER] * 150
    pool += [
        f" {FOOTER.upper()}\r",
        "É" * 40,
        "é" * 40,
        "😀" * 39,
        "x" * 39,
        "x" * 40,
        "",
    ] * 3
    sizes = [rng.choice([1, 5, 9]) for _ in range(150)] + [64, 65, 128, 300]
    rows = [
        (n % 150, "\n".join(rng.choices(pool, k=size))) for n, size in enumerate(sizes)
    ]
    rows += [*edge_case_rows(), (None, FOOTER), rows[3]]
    docs = with_conflicting_columns(
        documents(spark, rows), "keep", "position", "n_lines"
    )

    deduplicated = apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_docs))
    expected = in_order(reference_line_dedup(rows, min_chars, min_docs))
    assert (
        to_sorted_tuples(
            deduplicated, "row.doc_id", "n_lines", "n_dropped", "kept_text"
        )
        == expected
    )


def test_bitmaps_contain_only_blocks_with_dropped_lines(spark):
    long_text = "\n" * 130 + FOOTER + "\n" * 500
    docs = documents(
        spark, [(1, long_text), (2, "no footer"), *[(n, FOOTER) for n in range(3, 7)]]
    )
    bitmaps = {row.key.doc_id: row.keep for row in keep_bitmaps(docs).collect()}
    assert bitmaps == {1: {2: ~0b100}, 3: {0: ~1}, 4: {0: ~1}, 5: {0: ~1}}


def test_keeps_lines_repeated_in_only_four_documents(spark):
    assert keep_bitmaps(
        documents(spark, [(n, f"{FOOTER}\n" * 99) for n in range(4)])
    ).isEmpty()


def test_preserves_columns_and_drops_emptied_documents(spark):
    rows = [
        (1, f"own\n{FOOTER}"),
        *[(n, FOOTER) for n in range(2, 6)],
        (6, None),
        (7, ""),
    ]
    expected_rows = [(1, "own"), (5, FOOTER), (6, None), (7, "")]
    docs, expected = (
        with_conflicting_columns(documents(spark, r), "kept_text")
        for r in (rows, expected_rows)
    )
    actual = drop_shared_lines(docs)
    assert (actual.columns, to_sorted_tuples(actual)) == (
        expected.columns,
        to_sorted_tuples(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_shared_lines(documents(spark, [])).isEmpty()
