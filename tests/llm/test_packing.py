import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm.bin_plan import best_fit_decreasing, plan_bins
from shelfcast.llm.packing import assemble_sequences, pack_pieces
from shelfcast.llm.token_pieces import tokenize_and_chunk
from shelfcast.llm.word_ids import make_text_encoder
from shelfcast.llm.word_memo import RaggedArray, WordCache
from tests.llm.corpora import (
    documents,
    in_order,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"
CAPACITY = 30
packing_instances = st.lists(st.integers(1, CAPACITY) | st.integers(6, 16), max_size=10)


def tokenizer_file(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def count_packed_sizes(bins):
    return Counter(
        size for b in bins for size, per_bin in b.runs for _ in range(per_bin * b.count)
    )


@cache
def fewest_bins(items, rooms=()):
    if not items:
        return len(rooms)
    choices = [
        (*rooms[:n], free_space - items[0], *rooms[n + 1 :])
        for n, free_space in enumerate(rooms)
    ]
    choices.append((*rooms, CAPACITY - items[0]))
    return min(fewest_bins(items[1:], tuple(sorted(c))) for c in choices if min(c) >= 0)


@settings(max_examples=400, deadline=None)
@given(packing_instances)
def test_reduction_preserves_optimal_bin_count(items):
    fixed, fitted = plan_bins(Counter(items), CAPACITY)
    assert count_packed_sizes(fixed + fitted) == Counter(items)
    assert all(
        b.room == CAPACITY - sum(s * n for s, n in b.runs) >= 0 for b in fixed + fitted
    )
    remaining = tuple(sorted(count_packed_sizes(fitted).elements(), reverse=True))
    optimum = fewest_bins(tuple(sorted(items, reverse=True)))
    assert sum(bins.count for bins in fixed) + fewest_bins(remaining) == optimum


def test_reduction_fixes_bins_of_one_two_and_three_items():
    fixed, _ = plan_bins(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert [bins.runs for bins in fixed] == [((99, 1),), ((94, 1), (6, 1))]
    fixed, fitted = plan_bins({40: 10**12, 30: 2 * 10**12}, 100)
    assert (fixed, fitted) == ([(0, 10**12, ((30, 2), (40, 1)))], [])


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    free_space = []
    for size in sorted(items, reverse=True):
        free_space.append(CAPACITY)
        free_space[
            free_space.index(min(free for free in free_space if free >= size))
        ] -= size
    fitted = best_fit_decreasing(
        np.bincount(np.array(items, int), minlength=CAPACITY + 1)
    )
    assert [b.room for b in fitted for _ in range(b.count)] == sorted(
        free for free in free_space if free < CAPACITY
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_sequences_contain_all_document_tokens(spark, name):
    edge_case_text = "It's <|endoftext|>x <|ENDOFTEXT|> e\u0301 \u0301 ΣΑΣ 12 a\x1cb\x85c\u2003d  ''s ~ x~ "
    rows = [(n, generate_text(n, n % 45)) for n in range(150)] + [
        (200, edge_case_text),
        (201, "a " * 63),
    ]
    rows += edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows), "length", "piece")
    chunks = tokenize_and_chunk(docs, tokenizer_file(name), end_id=1, capacity=64)
    packed = pack_pieces(
        with_conflicting_columns(chunks, "offset", "first"), capacity=64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }

    def read_chunk(row):
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        assert zlib.crc32(ids) == row.ids_crc32
        return row.doc_id, row.piece, row.start, ids.tolist()

    tokenizer, expected = Tokenizer.from_file(tokenizer_file(name)), []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        expected += [
            (doc_id, n // 64, n, ids[n : n + 64]) for n in range(0, len(ids), 64)
        ]
    assert in_order(map(read_chunk, packed.collect())) == in_order(expected)

    n_tokens = sum(len(ids) for *_, ids in expected)
    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(map(len, sequences.values())) == 4 * n_tokens
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= 1.01 * n_tokens / 64


def test_per_word_encoding_matches_tokenizer_output():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rng = random.Random(1)
    fragments = [
        *"aAJsStx1.,.,'~é\u030cİΣ中  \n\x1c\xa0",
        "ll",
        "The",
        "</w>",
        "<|endoftext|>",
        "<|ENDofTEXT|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    ids, counts = make_text_encoder(tokenizer)([text.encode() for text in texts])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_empty_input_returns_no_sequences(spark):
    assert pack_pieces(
        tokenize_and_chunk(documents(spark, []), tokenizer_file(), end_id=1)
    ).isEmpty()


@pytest.mark.parametrize("length", [None, 65])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError):
        pack_pieces(table(spark, PIECES_SCHEMA, [(1, 0, length)]), capacity=64)


def test_word_cache_returns_correct_values_under_collisions():
    def to_code_points(words):
        codes = np.array(list(map(ord, "".join(words))), np.uint32)
        return RaggedArray(codes, np.array(list(map(len, words)), np.int64))

    word_cache = WordCache(to_code_points, slot_bits=7)
    for seed in range(8):
        texts = [generate_text(seed, 60), "", generate_text(seed, 9).upper()]
        actual = word_cache([t.encode() for t in texts])
        expected = to_code_points([t.replace(" ", "") for t in texts])
        assert all(map(np.array_equal, actual, expected))
