"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton.

Texts are normalised to space-separated words: A-Z is lower-cased, and non-alphanumeric ASCII
characters are treated as separators. A window is a word n-gram of a benchmark item, or the whole
item if it is shorter than n. A document word is a hit if it falls within a matched window.

Items are split into half-window chunks, so every window contains a full chunk. The automaton
indexes only these chunks, so it is no larger than the benchmark. A chunk match is verified by
looking up the few windows that could contain it, at a cost independent of how many items share
the chunk. Documents are scanned map-side, with no shuffle.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.batches import iter_text_batches, broadcast_with_code, to_utf8
from shelfcast.llm.text import wrap_in_struct, row_key
from shelfcast.sources.scratch import materialize

# An automaton uses about 100 bytes of memory per byte of benchmark text.
MAX_AUTOMATON_BYTES = 2 << 20

_MATCH_SCHEMA = (
    "n_words bigint, n_hit bigint, item_ids array<string>,"
    " spans array<struct<first_word: int, end_word: int, start: int, end: int>>"
)
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Return `doc_id, n_words, n_hit, item_ids, spans, contaminated` for each input row.

    `item_ids` is sorted lexicographically. `spans` holds the contiguous ranges of matched words,
    as both word indices and code point offsets into the original text (zero-based, end-exclusive).
    A document is contaminated if at least one word and at least `min_hit_percent` of its words
    match. Null or empty texts have no words, and long texts are not truncated. Other columns are
    ignored. Empty input returns no rows, and an empty benchmark produces no matches.

    `benchmark` must have `item_id` and `text` columns. Rows with the same id, such as a question
    and its answer, form one item. Null ids are treated as empty strings, and rows without words
    never match. A benchmark larger than `max_automaton_bytes` is sharded and scanned in multiple
    passes, with the same result.
    """
    texts = docs.select(F.struct("doc_id").alias("row"), row_key(), to_utf8())
    matches = _match_benchmark(
        texts, benchmark, window, min_hit_percent, max_automaton_bytes
    )
    return matches.select("row.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    max_automaton_bytes: int = MAX_AUTOMATON_BYTES,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags as contaminated."""
    texts = wrap_in_struct(docs, row_key(), to_utf8())
    matches = _match_benchmark(
        texts, benchmark, window, min_hit_percent, max_automaton_bytes
    )
    return matches.where(~F.col("contaminated")).select("row.*")


class _BenchmarkMatcher:
    """An automaton over benchmark item chunks, with an inverted index from window to item ids."""

    def __init__(self, items: Iterable[tuple[str, bytes]], window: int) -> None:
        self.window = window
        self.piece_words = (window + 1) // 2
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        ids_by_ngram = defaultdict(list)
        for item_id, text in items:
            words = _normalize_words(text)
            if not words:
                continue
            ngram_size = min(window, len(words))
            for start in range(len(words) - ngram_size + 1):
                ids_by_ngram[b" ".join(words[start : start + ngram_size])].append(
                    item_id
                )
            chunk_size = self.piece_words if ngram_size == window else ngram_size
            for end in range(chunk_size, len(words) + 1, chunk_size):
                self.automaton.add_word(
                    _join_words(words[end - chunk_size : end]), chunk_size
                )
        self.automaton.make_automaton()
        # Intern the sets so that windows with the same item ids share one object.
        intern_set = cache(frozenset)
        self.holders = {
            ngram: intern_set(tuple(ids)) for ngram, ids in ids_by_ngram.items()
        }

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, frozenset[str]]]:
        """Yield the start word index, end word index and item ids of each matched window."""
        if not self.holders:
            return
        text = _join_words(words)
        prev_offset = end = 0
        for end_offset, chunk_size in self.automaton.iter(text):
            end += text.count(" ", prev_offset, end_offset)
            prev_offset = end_offset
            for start, stop in self._runs_around(end - chunk_size, end, len(words)):
                if item_ids := self.holders.get(b" ".join(words[start:stop])):
                    yield start, stop, item_ids

    def _runs_around(
        self, start: int, end: int, n_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans for a matched chunk (possibly a whole item) and each window containing it."""
        yield start, end
        if end - start == self.piece_words:
            for offset in range(
                max(0, end - self.window), min(start, n_words - self.window) + 1
            ):
                yield offset, offset + self.window

    def findings(self, text: bytes, prior_matches: dict | None) -> dict:
        """Return a `_MATCH_SCHEMA` row for the text, merged with matches from previous passes."""
        words = _normalize_words(text)
        spans, item_id_sets = [], set()
        if prior_matches:
            spans = [
                (span["first_word"], span["end_word"])
                for span in prior_matches["spans"]
            ]
            item_id_sets.add(frozenset(prior_matches["item_ids"]))
        for start, end, item_ids in self.matches(words):
            spans.append((start, end))
            item_id_sets.add(item_ids)
        spans = _merge_spans(spans)
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in spans),
            "item_ids": sorted(set().union(*item_id_sets)),
            "spans": _add_char_offsets(spans, text) if spans else [],
        }


def _match_benchmark(
    texts: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_hit_percent: int,
    max_bytes: int,
) -> DataFrame:
    *leading_shards, last_shard = _shard_benchmark(benchmark, max_bytes)
    prior = F.lit(None).cast("boolean")
    if leading_shards:
        keyed = texts.select(F.col("key").alias("row"), prior.alias("earlier"), "text")
        hits = None
        for shard in leading_shards:
            matches = materialize(
                _scan_shard(keyed, shard, window).where("n_hit > 0").distinct()
            )
            hits = matches if hits is None else hits.union(matches)
        agg_exprs = [
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("spans", "item_ids")
        ]
        hits = hits.groupBy(F.col("row").alias("key")).agg(
            F.struct(*agg_exprs).alias("earlier")
        )
        texts = texts.join(hits, "key", "left")
        prior = F.col("earlier")

    matches = _scan_shard(
        texts.select("row", prior.alias("earlier"), "text"), last_shard, window
    )
    n_hit = F.col("n_hit")
    meets_threshold = 100 * n_hit >= min_hit_percent * F.col("n_words")
    return matches.withColumn("contaminated", (n_hit > 0) & meets_threshold)


def _shard_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the benchmark into shards of at most `max_bytes`, unless one hash bucket is larger."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, to_utf8()).distinct()
    bucket = F.pmod(F.xxhash64("item_id", "text"), F.lit(1 << 16))
    sizes = (
        items.groupBy(bucket)
        .agg(F.sum(F.length("text") + F.length("item_id")))
        .collect()
    )
    starts, shard_bytes = [0], 0
    for bucket_id, size in sorted(sizes):
        if shard_bytes and shard_bytes + size > max_bytes:
            starts.append(bucket_id)
            shard_bytes = 0
        shard_bytes += size
    ends = [*starts[1:], 1 << 16]
    return [
        items.where(bucket.between(start, end - 1)) for start, end in zip(starts, ends)
    ]


def _scan_shard(texts: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Scan `row, earlier, text` rows against one shard, returning `row` plus `_MATCH_SCHEMA`."""
    matcher = broadcast_with_code(
        texts.sparkSession, _BenchmarkMatcher(items.collect(), window)
    )
    match_schema = StructType.fromDDL(_MATCH_SCHEMA)
    arrow_schema = to_arrow_schema(match_schema)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, text_batch in iter_text_batches(batches):
            matches = list(
                map(matcher.value.findings, text_batch, rows["earlier"].to_pylist())
            )
            yield pa.RecordBatch.from_pylist(matches, arrow_schema).add_column(
                0, "row", rows["row"]
            )

    return texts.mapInArrow(
        scan_batches, StructType([texts.schema["row"], *match_schema])
    )


def _normalize_words(text: bytes) -> list[bytes]:
    return bytes(text).translate(_NORMALIZATION_TABLE).split()


def _join_words(words: Sequence[bytes]) -> str:
    """Join and pad words with single spaces, decoding each byte as one character."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _add_char_offsets(
    spans: list[tuple[int, int]], text: bytes
) -> list[tuple[int, int, int, int]]:
    offsets = [
        word.span() for word in _WORD_PATTERN.finditer(text.decode(errors="replace"))
    ]
    return [
        (start, end, offsets[start][0], offsets[end - 1][1]) for start, end in spans
    ]
