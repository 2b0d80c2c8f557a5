import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import shingles
from shelfcast.llm.batches import hash_words
from shelfcast.llm.components import connected_components
from shelfcast.llm.jaccard_join import count_links, drop_near_copies, near_copy_classes
from shelfcast.llm.shingles import JaccardSimilarity
from tests.llm.corpora import (
    ascii_lower,
    split_on_whitespace,
    documents,
    in_order,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples


def reference_jaccard_join(rows, similarity):
    """Yield each row's doc ID, shingle count, component ID and link count by comparing all pairs."""

    def shingle_set(text):
        words = tuple(split_on_whitespace(ascii_lower(text or "")))
        starts = range(max(len(words) - similarity.width, 0) + 1 if words else 0)
        return {words[start : start + similarity.width] for start in starts}

    sets = [shingle_set(text) for _, text in rows]
    components = [{n} for n in range(len(rows))]
    n_links = [0] * len(rows)
    candidates = [
        n for n, (doc_id, _) in enumerate(rows) if sets[n] and doc_id is not None
    ]
    for a, b in combinations(candidates, 2):
        overlap = len(sets[a] & sets[b])
        if 100 * overlap >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            merged = components[a] | components[b]
            for n in merged:
                components[n] = merged
    for (doc_id, _), doc_shingles, members, count in zip(
        rows, sets, components, n_links
    ):
        yield doc_id, len(doc_shingles), min(rows[n][0] for n in members), count


def apply_random_edits(text, rng, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


def build_near_duplicate_corpus():
    """Build rows with near-threshold clusters and chains, sizes near a band boundary, and shared passages."""
    rng = random.Random(1)
    texts = [
        apply_random_edits(generate_text(1, 131), rng, rng.randrange(5))
        for _ in range(120)
    ]
    texts += [
        apply_random_edits(generate_text(n // 4, 20 + n // 4), rng, n % 3)
        for n in range(8, 240)
    ]
    texts.append(generate_text(99, 90))
    for _ in range(40):
        texts.append(apply_random_edits(texts[-1], rng, 1))
    texts += [f"{generate_text(98, 60)} {generate_text(100 + n, n)}" for n in range(40)]
    texts += [generate_text(97, 200)] * 30 + [
        "a b",
        "A\tb",
        "b a",
        "É",
        "é",
        "a b c d e",
        "a " * 50,
        "a " * 9,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *edge_case_rows(),
        (None, texts[0]),
        (8000, None),
        (8001, ""),
    ]


@pytest.mark.parametrize(
    "similarity, max_common, block_sets",
    [
        (JaccardSimilarity(4, 85), 1 << 18, 256),
        (JaccardSimilarity(5, 80), 100, 8),
        (JaccardSimilarity(2, 40), 0, 64),
    ],
)
def test_components_match_all_pairs_comparison(
    spark, similarity, max_common, block_sets
):
    rows = build_near_duplicate_corpus()
    docs = with_conflicting_columns(documents(spark, rows), "component_id", "signature")
    components = near_copy_classes(docs, similarity, max_common, block_sets)
    expected = in_order(row[:3] for row in reference_jaccard_join(rows, similarity))
    assert (
        to_sorted_tuples(components, "doc_id", "n_shingles", "component_id") == expected
    )


@pytest.mark.parametrize(
    "similarity, block_sets",
    [(JaccardSimilarity(), 8), (JaccardSimilarity(2, 40), 256)],
)
def test_link_counts_match_all_pairs_comparison(spark, similarity, block_sets):
    rows = build_near_duplicate_corpus()
    docs = with_conflicting_columns(documents(spark, rows), "n_links", "weight", "root")
    link_counts = count_links(docs, similarity, block_sets=block_sets)
    assert to_sorted_tuples(link_counts) == in_order(
        reference_jaccard_join(rows, similarity)
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    words = generate_text(1, 14).split()
    ten_shingles, eight_shingles, six_shingles = (
        " ".join(words[: n + 4]) for n in (10, 8, 6)
    )
    rows = [
        (2, ten_shingles),
        (2, ten_shingles),
        (3, eight_shingles),
        (4, six_shingles),
        (5, None),
        (6, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "is_representative", "count"
    )
    deduplicated = drop_near_copies(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated) == to_sorted_tuples(
        docs.filter("doc_id != 3").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_copies(documents(spark, [])).isEmpty()
    assert count_links(documents(spark, [])).isEmpty()


def test_connected_components_of_long_chain_and_star(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, n) for n in range(100, 200)],
        (7, 7),
        (900, None),
    ]
    actual = connected_components(table(spark, "a bigint, b bigint", edges))
    assert to_sorted_tuples(actual) == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 200), 500]
    ]


hash_sets = st.sets(
    st.integers(0, 2**64 - 1) | st.integers(0, 300), min_size=1, max_size=200
)


@given(hash_sets, hash_sets, hash_sets, st.integers(1, 100))
def test_bitmap_bound_never_underestimates_overlap(shared, left, right, percent):
    sets = [np.array(sorted(shared | hashes), np.uint64) for hashes in (left, right)]
    bitmaps = shingles.stack_signatures(
        [JaccardSimilarity(5, percent).signature(hashes) for hashes in sets]
    )
    (bound,) = shingles.overlap_upper_bounds(
        bitmaps, np.array(list(map(len, sets))), 0, np.array([1])
    )
    assert (
        bound
        >= shingles.intersection_size(*sets)
        == len((shared | left) & (shared | right))
    )


@pytest.mark.parametrize("size", [60, 255, 1023, 1024, 20_000])
def test_compact_signatures_keep_matches_and_prune_half_overlapping_sets(size):
    similarity = JaccardSimilarity(5, 80)
    pool = np.random.default_rng(size).integers(0, 2**64, 2 * size, np.uint64)
    sets = [pool[:size], pool[: size * 5 // 4], pool[size // 3 :][:size]]
    signatures = [similarity.signature(hashes) for hashes in sets]
    sizes = np.array(list(map(len, sets)))
    bitmaps = shingles.stack_signatures(signatures)
    bounds = shingles.overlap_upper_bounds(bitmaps, sizes, 0, np.array([1, 2]))
    assert similarity.links(bounds, size, sizes[1:]).tolist() == [True, False]
    assert 8 * len(signatures[0]) <= max(256, 2 * size)


@given(st.lists(st.text("aAb\x00é \n", max_size=40), min_size=1))
def test_hashes_are_equal_iff_normalized_words_are_equal(texts):
    words = [split_on_whitespace(ascii_lower(text)) for text in texts]
    hashed = hash_words([text.encode() for text in texts])
    assert hashed.counts.tolist() == list(map(len, words))
    all_words = sum(words, [])
    assert (
        len(set(all_words))
        == len(set(hashed.hashes))
        == len(set(zip(all_words, hashed.hashes)))
    )
