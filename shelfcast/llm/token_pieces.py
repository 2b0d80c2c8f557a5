"""Tokenize documents and split them into chunks that fit a training sequence."""

from __future__ import annotations

import zlib

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfcast.llm.batches import map_texts, segment_ids, places, broadcast_with_code
from shelfcast.llm.word_ids import make_text_encoder


def tokenize_and_chunk(
    docs_df: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 4096,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per chunk: `doc_id, piece, start, length, ids_crc32`, plus `ids` if `with_ids`.

    Token IDs are encoded as little-endian 32-bit integers, and the checksum covers those bytes.
    Each document is tokenized without special tokens and terminated with `end_id`. Only documents
    longer than `capacity` are split, into full chunks and a remainder. A null or empty text yields
    just `end_id`. `tokenizer_file` is a `tokenizers` JSON file that must be readable by the driver.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder_broadcast = broadcast_with_code(
        docs_df.sparkSession, make_text_encoder(tokenizer)
    )

    def chunk_batch(texts: list[bytes]) -> dict:
        token_ids, token_counts = encoder_broadcast.value(texts)
        token_ids = np.insert(token_ids, np.cumsum(token_counts), end_id).astype(
            "<u4", copy=False
        )
        n_chunks = token_counts // capacity + 1
        doc_indices = segment_ids(n_chunks)
        chunk_indices = places(n_chunks)
        lengths = np.minimum(
            token_counts[doc_indices] + 1 - chunk_indices * capacity, capacity
        )
        chunks = np.split(token_ids, np.cumsum(lengths)[:-1])
        return {
            "owner": doc_indices,
            "piece": chunk_indices,
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids_crc32": list(map(zlib.crc32, chunks)),
            "ids": (chunk.tobytes() for chunk in chunks),
        }

    schema = "piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_texts(
        docs_df, chunk_batch, f"{schema}, ids binary" if with_ids else schema
    )
