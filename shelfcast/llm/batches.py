"""Utilities for processing texts in size-bounded batches and hashing words in Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.text import null_to_empty

# A batch's intermediate arrays are many times its size and should fit in the CPU cache.
TEXT_BATCH_BYTES = 1 << 18

# An odd multiplier (2^64 divided by the golden ratio), and bit masks for the lowest 0 to 8 bytes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class _SelfContainedPickle(bytes):
    """A pickled payload that embeds its classes and functions and unpickles to the original object."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)


def broadcast_with_code(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model together with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(cloudpickle.dumps(model)))


def to_utf8(text: Column | str = "text") -> Column:
    """Convert a text column to the non-null binary `text` column that `iter_text_batches` expects."""
    return null_to_empty(text).cast("binary").alias("text")


def iter_text_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (other columns, texts) batches with about `TEXT_BATCH_BYTES` of text, or one longer text."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 256
        starts = np.flatnonzero(
            np.diff(np.cumsum(row_sizes) // TEXT_BATCH_BYTES, prepend=-1)
        )
        for start, end in pairwise([*starts, len(batch)]):
            rows = batch[start:end]
            yield rows.drop_columns("text"), rows["text"].to_pylist()


def map_texts(
    docs_df: DataFrame,
    batch_fn: Callable[[list[bytes]], Mapping[str, Sequence]],
    schema: str,
    carry: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Apply `batch_fn` to each batch of UTF-8 texts and return the `carry` columns plus its output.

    `batch_fn` must return one value per text in each column, unless it also returns `owner`: the
    index of the source text for each output row.
    """
    input_df = docs_df.select(*carry, to_utf8())
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_batches(batches):
            result = batch_fn(texts)
            rows = rows.take(result["owner"]) if "owner" in result else rows
            columns = [
                pa.array(result[field.name], field.type) for field in arrow_schema
            ]
            yield pa.record_batch(
                [*rows.columns, *columns], [*rows.schema.names, *arrow_schema.names]
            )

    return input_df.mapInArrow(
        process_partition, StructType([*input_df.schema[:-1], *result_schema])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def places(counts: np.ndarray) -> np.ndarray:
    """Return each element's offset within its segment, given the lengths of consecutive segments."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class HashedWords(NamedTuple):
    """The flattened words of a text batch: hashes, byte offsets into `data` and counts per text."""

    hashes: np.ndarray
    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def spelled(self, selection: np.ndarray) -> list[str]:
        spans = zip(self.starts[selection].tolist(), self.ends[selection].tolist())
        return [self.data[start:end].decode(errors="replace") for start, end in spans]

    def endings(self) -> np.ndarray:
        """Pack each word's last two bytes into an integer; a one-byte word repeats its byte."""
        byte_values = np.frombuffer(self.data, np.uint8)
        last = byte_values[self.ends - 1]
        second_last = byte_values[np.maximum(self.ends - 2, self.starts)]
        return last.astype(np.uint64) << 8 | second_last


def hash_words(texts: Sequence[bytes], lower: bool = True) -> HashedWords:
    """Hash each whitespace-delimited word to 64 bits, lowercasing ASCII letters by default."""
    data = b" ".join([b"", *texts, b" " * 8])
    data = data.lower() if lower else data
    byte_values = np.frombuffer(data, np.uint8)
    in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Words are read in 8-byte chunks, and most fit in a single chunk.
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, n_extra_chunks)
    offset = 8 * places(n_extra_chunks) + 8
    extra_chunks = (
        chunks[starts[word_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offset, 8)]
    )
    np.add.at(
        hashes,
        word_idx,
        mix64(mix64(extra_chunks) + offset.astype(np.uint64) * HASH_MULTIPLIER),
    )
    hashes += lengths.astype(np.uint64) * HASH_MULTIPLIER

    text_ends = np.cumsum([len(text) + 1 for text in texts])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return HashedWords(hashes, data, starts, boundaries[1::2], counts)


def tally(
    hash_arrays: Iterable[np.ndarray], at_least: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts `hash, n` per buffer of about four million hashes, where n >= `at_least`."""

    def flush(buffer: list[np.ndarray]) -> pa.RecordBatch:
        hashes = np.concatenate(buffer).view(np.int64)
        buffer.clear()
        hashes.sort()
        shifted = hashes[at_least - 1 :]
        values, counts = np.unique(
            shifted[shifted == hashes[: len(shifted)]], return_counts=True
        )
        return pa.record_batch({"hash": values, "n": counts + (at_least - 1)})

    buffer, buffer_size = [], 0
    for array in hash_arrays:
        buffer.append(array)
        buffer_size += len(array) + 16
        if buffer_size >= 1 << 22:
            yield flush(buffer)
            buffer_size = 0
    if buffer:
        yield flush(buffer)
