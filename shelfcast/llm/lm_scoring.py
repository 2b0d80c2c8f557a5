"""Score documents by masked pseudo-likelihood, using a model trained on the whole corpus.

Each word is masked in turn and predicted from its left and right context by `window_network`.
The document's score is the sum of these conditional log-probabilities (Salazar et al., "Masked
language model scoring", 2020).

The most frequent words have dedicated symbols; all others map to a suffix symbol. A suffix symbol's
probability is distributed over its words by corpus frequency, so scores are true word-level
log-probabilities and rare words score lower than common ones. Counts are kept for every word: the
most frequent are broadcast, and the rest stay in a table that is joined to the documents.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm import window_network as network
from shelfcast.llm.batches import (
    HASH_MULTIPLIER,
    hash_words,
    map_texts,
    segment_ids,
    iter_text_batches,
    broadcast_with_code,
    tally,
    to_utf8,
)
from shelfcast.llm.gathering import filter_less_frequent, collect_most_frequent
from shelfcast.sources.scratch import materialize

# The first symbols are reserved for suffixes. The low eight bits of a word id encode its suffix.
_N_SUFFIX_SYMBOLS = 256
_N_WORD_SYMBOLS = network.N_SYMBOLS - _N_SUFFIX_SYMBOLS

# Logs are summed in fixed point at this resolution, so that scores do not depend on row order.
_LOG_PROB_RESOLUTION = 2.0**-27


@dataclass(frozen=True)
class MaskedLanguageModel:
    """Network parameters, plus each word's symbol and log-probability given that symbol.

    `symbols` and `log_shares` are aligned with the vocabulary `listed`, followed by one entry per
    suffix for a word with count 1. An out-of-vocabulary (OOV) word has that entry's probability
    multiplied by its count in `rare_counts` (`hash, n`), or by 1 if it was not seen in training.
    """

    parameters: np.ndarray
    listed: pd.Index
    symbols: np.ndarray
    log_shares: np.ndarray
    rare_counts: DataFrame | None

    def head(self) -> MaskedLanguageModel:
        """Return a copy without the `rare_counts` DataFrame, so that it can be broadcast."""
        return replace(self, rare_counts=None)

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Return the padded symbol sequence and each word's position, text index and log share."""
        word_ids, counts = _compute_word_ids(texts)
        return self.lay_out(word_ids, counts, self.listed.get_indexer(word_ids))

    def lay_out(
        self, word_ids: np.ndarray, counts: np.ndarray, vocab_indices: np.ndarray
    ) -> tuple:
        """Like `encode`, but from word ids, word counts per text and indices into `listed`."""
        vocab_indices = np.where(
            vocab_indices < 0,
            len(self.listed) + (word_ids & (_N_SUFFIX_SYMBOLS - 1)),
            vocab_indices,
        )
        text_indices = segment_ids(counts)
        positions = np.arange(len(word_ids)) + network.CONTEXT_RADIUS * (
            text_indices + 1
        )
        symbols = np.full(
            len(word_ids) + network.CONTEXT_RADIUS * (len(counts) + 1),
            network.PAD_SYMBOL,
            np.int16,
        )
        symbols[positions] = self.symbols[vocab_indices]
        return symbols, positions, text_indices, self.log_shares[vocab_indices]


def fit_masked_model(
    docs: DataFrame,
    max_words: int = 1 << 18,
    n_merges: int = 3,
    n_epochs: int = 1,
    learning_rate: float = 0.01,
    seed: int = 42,
) -> MaskedLanguageModel:
    """Count all words in the corpus, then train on every word once per epoch.

    Each epoch processes the texts in `n_merges` shards. Each task trains a replica of the network
    on its partition of a shard, and the replicas are averaged before the next shard, so the weights
    depend slightly on input partitioning. Only the top `max_words` counts and the weights are
    collected to the driver. The remaining counts are stored in a scratch table, so the model is
    valid only within the enclosing `scratch_scope`.
    """
    texts = docs.select(to_utf8())
    model = _init_model(_count_words(texts), max_words, seed)
    for step in range(n_epochs * n_merges):
        shard = texts.where(
            F.pmod(F.xxhash64("text"), F.lit(n_merges)) == step % n_merges
        )
        model = replace(
            model, parameters=_train_and_average(shard, model, learning_rate)
        )
    return model


def score_documents(docs: DataFrame, model: MaskedLanguageModel) -> DataFrame:
    """Return `doc_id, n_tokens, pseudo_log_likelihood, pseudo_perplexity` for each input row.

    Tokens are split on whitespace, with A-Z lower-cased. Scores use natural logarithms. Null or
    empty texts have a log-likelihood of 0 and a null perplexity, and long texts are not truncated.
    Identical texts get the same score regardless of id, other columns are ignored, and empty input
    returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model.head())

    def score_batch(texts: list[bytes]) -> dict:
        word_ids, counts = _compute_word_ids(texts)
        vocab_indices = broadcast_model.value.listed.get_indexer(word_ids)
        symbols, positions, text_indices, log_shares = broadcast_model.value.lay_out(
            word_ids, counts, vocab_indices
        )
        log_probs = (
            network.log_chances(broadcast_model.value.parameters, symbols, positions)
            + log_shares
        )
        oov_offsets = np.searchsorted(
            text_indices[vocab_indices < 0], np.arange(len(texts) + 1)
        )
        return {
            "n_tokens": counts,
            "pseudo_log_likelihood": np.bincount(text_indices, log_probs, len(texts)),
            "unlisted": pa.ListArray.from_arrays(
                oov_offsets, word_ids[vocab_indices < 0]
            ),
        }

    schema = "n_tokens bigint, pseudo_log_likelihood double, unlisted array<bigint>"
    scored = map_texts(docs, score_batch, schema)
    if model.rare_counts is not None:
        scored = _add_oov_log_counts(scored, model.rare_counts)
    mean_log_prob = F.try_divide("pseudo_log_likelihood", "n_tokens")
    return scored.drop("unlisted").withColumn(
        "pseudo_perplexity", F.exp(-mean_log_prob)
    )


def _add_oov_log_counts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the log count of each OOV word in `unlisted`, which was initially scored with count 1."""
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))
    # Skip words with a count of 1, since log(1) = 0.
    fixed_point_log = (
        F.rint(F.log("n") / _LOG_PROB_RESOLUTION).cast("bigint").alias("units")
    )
    log_counts = counts.where(F.col("n") > 1).select("hash", fixed_point_log)
    adjustments = (
        scored.select("row", F.explode("unlisted").alias("hash"))
        .join(log_counts.hint("shuffle_hash"), "hash")
        .groupBy("row")
        .agg((F.sum("units") * _LOG_PROB_RESOLUTION).alias("gain"))
    )
    total = F.col("pseudo_log_likelihood") + F.coalesce("gain", F.lit(0.0))
    joined = scored.join(adjustments.hint("shuffle_hash"), "row", "left")
    return joined.select("doc_id", "n_tokens", total.alias("pseudo_log_likelihood"))


def _compute_word_ids(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    words = hash_words(texts)
    return (words.hashes << 8 | words.endings() * HASH_MULTIPLIER >> 56).view(
        np.int64
    ), words.counts


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return tally(
            _compute_word_ids(text_batch)[0]
            for _, text_batch in iter_text_batches(batches)
        )

    partial_counts = texts.mapInArrow(count_partition, "hash bigint, n bigint")
    return materialize(partial_counts.groupBy("hash").agg(F.sum("n").alias("n")))


def _init_model(counts: DataFrame, max_words: int, seed: int) -> MaskedLanguageModel:
    vocab = collect_most_frequent(counts, max_words)
    word_ids = vocab["hash"].to_numpy()
    word_counts = vocab["n"].to_numpy()
    suffixes = word_ids & (_N_SUFFIX_SYMBOLS - 1)

    # Count the OOV tokens per suffix, plus a pseudocount of 1 for unseen words.
    oov_counts = 1.0 - np.bincount(suffixes, word_counts, _N_SUFFIX_SYMBOLS)
    suffix_counts = counts.groupBy(F.pmod("hash", F.lit(_N_SUFFIX_SYMBOLS))).agg(
        F.sum("n")
    )
    for suffix, n_tokens in suffix_counts.collect():
        oov_counts[suffix] += n_tokens

    rank = np.arange(len(word_ids))
    symbols = np.where(rank < _N_WORD_SYMBOLS, _N_SUFFIX_SYMBOLS + rank, suffixes)
    symbols = np.concatenate([symbols, np.arange(_N_SUFFIX_SYMBOLS)]).astype(np.int16)
    symbol_counts = np.bincount(
        symbols, np.concatenate([word_counts, oov_counts]), network.N_SYMBOLS
    )
    word_probs = (
        np.concatenate([word_counts, np.ones(_N_SUFFIX_SYMBOLS)])
        / symbol_counts[symbols]
    )
    parameters = network.init_parameters(symbol_counts + 1e-3, seed)
    rare_counts = filter_less_frequent(counts, vocab) if oov_counts.max() > 1 else None
    return MaskedLanguageModel(
        parameters,
        pd.Index(word_ids),
        symbols,
        np.log(word_probs).astype(np.float32),
        rare_counts,
    )


def _train_and_average(
    texts: DataFrame, model: MaskedLanguageModel, learning_rate: float
) -> np.ndarray:
    broadcast_model = broadcast_with_code(texts.sparkSession, model.head())

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            broadcast_model.value.encode(text_batch)[:2]
            for _, text_batch in iter_text_batches(batches)
        )
        parameters, n_seen = network.train(
            broadcast_model.value.parameters, sequences, learning_rate
        )
        weighted_params = n_seen * np.append(parameters.astype(float), 1)
        yield pa.record_batch({"weighed": [weighted_params.tobytes()]})

    # Use tree aggregation so that no single node receives every task's replica.
    replicas = texts.mapInArrow(train_partition, "weighed binary").rdd.map(
        lambda row: np.frombuffer(row[0])
    )
    total = replicas.treeAggregate(np.zeros(1), operator.add, operator.add, depth=3)
    broadcast_model.destroy()
    return (
        (total[:-1] / total[-1]).astype(np.float32) if total[-1] else model.parameters
    )
