import random
import re

import pytest

from shelfcast.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpora import (
    ascii_lower,
    documents,
    in_order,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
    )


def reference_contamination_search(rows, items, window):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_key = "" if item_id is None else str(item_id)
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_key
            )
    for doc_id, text in rows:
        words = tokenize_words(text)
        hits = set()
        item_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hits.update(range(start, start + length))
                    item_ids |= matched_ids
        yield doc_id, len(words), len(hits), sorted(item_ids), bool(hits) and 20 * len(
            hits
        ) >= len(words)


@pytest.mark.parametrize(
    "window, max_bytes", [(13, 10**6), (13, 700), (6, 10**6), (1, 10**6)]
)
def test_hits_match_brute_force_ngram_search(spark, window, max_bytes):
    rng = random.Random(window)

    def random_text(n_words):
        words = rng.choices(["a", "A", "b", "b", "é"], k=n_words)
        return "".join(word + rng.choice([" ", ", ", "\n", "_"]) for word in words)

    items = [(n % 25, random_text(rng.randint(7, 40))) for n in range(30)]
    items += [(100, "?!"), (101, None), (None, "ka lo"), (102, "É"), items[0]]
    rows = [(n, random_text(rng.randrange(150))) for n in range(150)]
    for n, (_, text) in enumerate(items[:30] * 3, 200):
        rows.append(
            (
                n,
                random_text(20)
                + text[rng.randrange(20) :][: rng.randint(25, 60)]
                + random_text(9),
            )
        )
    rows += edge_case_rows()

    docs = with_conflicting_columns(documents(spark, rows), "n_hit", "earlier")
    result = find_contamination(
        docs, table(spark, BENCHMARK_SCHEMA, items), window, 5, max_bytes
    )
    actual = to_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert actual == in_order(reference_contamination_search(rows, items, window))


def test_span_offsets_refer_to_original_text(spark):
    text = "😀 Früher: WHAT  is\nthe answer?? Nobody knows."
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "What is the answer")])
    (span,) = find_contamination(documents(spark, [(1, text)]), benchmark).first().spans
    assert text[span.start : span.end] == "WHAT  is\nthe answer"


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item = generate_text(1, 13)
    rows = [
        (1, f"{item} {generate_text(2, 247)}"),
        (2, f"{item} {generate_text(2, 248)}"),
        (3, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "contaminated")
    result = drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert (result.columns, to_sorted_tuples(result)) == (
        docs.columns,
        to_sorted_tuples(docs.filter("doc_id > 1")),
    )


def test_empty_tables(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    empty_benchmark = table(spark, BENCHMARK_SCHEMA, [])
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert to_sorted_tuples(
        find_contamination(documents(spark, [(1, "a b")]), empty_benchmark), "n_hit"
    ) == [(0,)]


def test_shared_item_prefix_alone_is_not_a_hit(spark):
    prefix = "which of the following is the best"
    items = [(n, f"{prefix} {n} {generate_text(n, 6)}") for n in range(5000)]
    rows = [(1, f"{prefix} way to go " * 5000), (2, f"so {items[77][1]}")]
    result = find_contamination(
        documents(spark, rows), table(spark, BENCHMARK_SCHEMA, items)
    )
    assert to_sorted_tuples(result, "doc_id", "n_hit", "item_ids") == [
        (1, 0, []),
        (2, 14, ["77"]),
    ]
