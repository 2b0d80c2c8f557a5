"""Score toxicity with a subsequence string-kernel SVM trained on labeled sentences.

A sentence is scored by its most toxic word. The SVM must therefore classify every word of a clean
sentence as negative, and one word of a toxic sentence, the witness, as positive (a
multiple-instance SVM, after Andrews et al., 2002). A document's score is a logistic calibration of
its highest margins.

Any number of adjacent words can also be concatenated into a single token, as long as their letters
fit within the kernel's window. These phrases are used in both training and scoring, which catches
insults split by whitespace and insults composed of benign words.

The model is fitted on a bounded sample. Every word of every document is then scored map-side, with
no shuffle. Symbols inside a word are ignored and spaced-out letters are collapsed, while the kernel
handles inserted or deleted letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import chain, count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_texts, segment_ids, broadcast_with_code
from shelfcast.llm.gathering import collect_stratified_sample
from shelfcast.llm.phrase_search import find_max_margin_phrases
from shelfcast.llm.string_kernel import (
    BUCKET_BITS,
    KernelMachine,
    SubsequenceKernel,
    fit_kernel_machine,
)
from shelfcast.llm.word_memo import RaggedArray, WordCache
from shelfcast.sources.scratch import materialize, scratch_scope

_NON_LETTER_PATTERN = re.compile(r"[\W\d_]+")
_SYMBOL_PATTERN = re.compile(r"[^\w\x20\x09-\x0D]|[\d_]")
_SPACED_LETTERS_PATTERN = re.compile(rb" \w \w \w(?: \w)*(?![\w\x80-\xff])")
_SENTENCE_END_PATTERN = re.compile(rb"[.!?]\s|\n")

_MAX_WORD_LENGTH = 24
_N_TOP_MARGINS = 2
_MINING_PASSES = 4
_HARD_NEGATIVES_PER_PASS = 1200
_SVM_COST = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A kernel machine and the logistic regression coefficients (`curve`) that calibrate it."""

    machine: KernelMachine
    curve: np.ndarray


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_texts: int = 4000,
    max_bytes: int = 12 << 20,
    n_landmarks: int = 640,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> ToxicityModel:
    """Fit a toxicity model on labeled sentences or longer texts.

    `labels_df` has columns `doc_id` and `toxic` (0 or 1). The training sample is capped at
    `max_texts` distinct texts and `max_bytes`, with half of each budget per class. Null labels and
    labels for unknown documents are ignored. If either class has no words, the model scores every
    text as the fraction of toxic labels, or 0 if there are no labels.
    """
    labels_df = labels_df.select(
        "doc_id", (F.col("toxic") == 1).alias("label")
    ).dropna()
    class_counts = dict(labels_df.groupBy("label").count().collect())

    def sample_class(label: bool) -> DataFrame:
        hash_bucket = F.pmod(F.xxhash64("doc_id"), F.lit(class_counts.get(label, 1)))
        downsampled_df = labels_df.filter(
            (F.col("label") == label) & (hash_bucket < max_texts)
        )
        return downsampled_df.orderBy(hash_bucket, "doc_id").limit(max_texts // 2)

    # Sample IDs before fetching texts so that the corpus is only scanned, never shuffled.
    with scratch_scope():
        sampled_ids_df = F.broadcast(sample_class(True).union(sample_class(False)))
        examples_df = materialize(
            docs_df.select("doc_id", "text").join(sampled_ids_df, "doc_id")
        )
        texts, is_toxic = collect_stratified_sample(examples_df, max_texts, max_bytes)
    toxic_fraction = class_counts.get(True, 0) / max(sum(class_counts.values()), 1)
    return _fit_on_sample(
        texts, np.array(is_toxic, bool), toxic_fraction, n_landmarks, kernel
    )


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and the highest word or phrase `margin` for each row.

    A null or empty text scores like a single benign word, and long texts are not truncated.
    Identical texts get the same score regardless of ID, other columns are ignored, and empty input
    produces no rows.
    """
    model_broadcast = broadcast_with_code(
        docs_df.sparkSession, (model.machine, _build_margin_cache(model.machine))
    )
    coefficients = model.curve

    def score_batch(texts: list[bytes]) -> dict:
        features = _build_calibration_features(texts, *model_broadcast.value)
        return {"score": _sigmoid(features @ coefficients), "margin": features[:, 0]}

    return map_texts(docs_df, score_batch, "score double, margin double")


class _TokenizedSample(NamedTuple):
    """The sample's tokens in order, as parallel arrays of vocabulary, sentence and text indices."""

    vocabulary: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    text: np.ndarray

    def holders(self, selection: np.ndarray) -> np.ndarray:
        """Return each vocabulary word's document frequency over the selected occurrences."""
        n_words = len(self.vocabulary)
        pairs = np.sort(
            self.text[selection].astype(np.int64) * n_words + self.word[selection]
        )
        return np.bincount(
            pairs[np.diff(pairs, prepend=-1) > 0] % n_words, minlength=n_words
        )


def _fit_on_sample(
    texts: Sequence[bytes],
    is_toxic: np.ndarray,
    toxic_fraction: float,
    n_landmarks: int,
    kernel: SubsequenceKernel,
) -> ToxicityModel:
    sample = _tokenize_sample(texts)
    in_toxic_text = is_toxic[sample.text]
    prior_log_odds = _logit(toxic_fraction)
    if in_toxic_text.all() or not in_toxic_text.any():
        constant_machine = KernelMachine(
            kernel, np.zeros(1 << BUCKET_BITS, np.float32), -1.0
        )
        return ToxicityModel(
            constant_machine, np.array([0.0] * (_N_TOP_MARGINS + 1) + [prior_log_odds])
        )

    n_clean = sample.holders(~in_toxic_text)
    word_priors = _compute_toxicity_priors(
        sample.vocabulary, sample.holders(in_toxic_text), n_clean
    )
    sample, word_priors = _add_phrase_tokens(sample, is_toxic, word_priors)
    n_clean = sample.holders(~is_toxic[sample.text])
    toxic_positions = _select_toxic_sentences(
        sample, is_toxic[sample.text], word_priors
    )
    clean_texts = [text for text, label in zip(texts, is_toxic) if not label]
    machine = _fit_on_sentences(
        sample, toxic_positions, clean_texts, n_clean, word_priors, n_landmarks, kernel
    )

    margin_cache = _build_margin_cache(machine)
    feature_batches = [
        _build_calibration_features(texts[i : i + 100], machine, margin_cache)
        for i in range(0, len(texts), 100)
    ]
    coefficients = _fit_logistic_regression(np.vstack(feature_batches), is_toxic)
    # Correct the intercept, since the sample's class balance may differ from the corpus's.
    coefficients[-1] += prior_log_odds - _logit(is_toxic.mean())
    return ToxicityModel(machine, coefficients)


def _tokenize_sample(texts: Sequence[bytes]) -> _TokenizedSample:
    vocabulary = defaultdict(count().__next__)

    @cache
    def encode_word(word: bytes) -> tuple[int, ...]:
        return tuple(
            vocabulary[form] for form in _normalize_word(word.decode(errors="replace"))
        )

    word_ids = []
    sentence_lengths = []
    sentence_text_ids = []
    for text_id, text in enumerate(texts):
        for sentence in _SENTENCE_END_PATTERN.split(_collapse_spaced_letters(text)):
            sentence_word_ids = list(
                chain.from_iterable(map(encode_word, sentence.split()))
            )
            word_ids += sentence_word_ids
            sentence_lengths.append(len(sentence_word_ids))
            sentence_text_ids.append(text_id)
    sentence = segment_ids(np.array(sentence_lengths, np.int64)).astype(np.int32)
    text = np.array(sentence_text_ids, np.int32)[sentence]
    return _TokenizedSample(
        np.array(list(vocabulary), object), np.array(word_ids, np.int32), sentence, text
    )


def _compute_toxicity_priors(
    vocabulary: np.ndarray, n_toxic: np.ndarray, n_clean: np.ndarray
) -> np.ndarray:
    """Return each word's maximum substring lift: observed over expected count in toxic texts."""
    substring_kernel = SubsequenceKernel(shortest=4, longest=8, max_gaps=0)

    def iter_occurrences():
        for start in range(0, len(vocabulary), 1 << 14):
            for word_ids, buckets, _ in substring_kernel.occurrences(
                vocabulary[start : start + (1 << 14)]
            ):
                yield start + word_ids, buckets

    observed, expected = np.zeros((2, 1 << BUCKET_BITS))
    n_toxic, n_expected = n_toxic.astype(float), n_clean * (
        n_toxic.sum() / n_clean.sum()
    )
    for word_ids, buckets in iter_occurrences():
        np.add.at(observed, buckets, n_toxic[word_ids])
        np.add.at(expected, buckets, n_expected[word_ids])
    lift = observed / (expected + 1)
    word_priors = np.zeros(len(vocabulary))
    for word_ids, buckets in iter_occurrences():
        np.maximum.at(word_priors, word_ids, lift[buckets])
    return word_priors


def _add_phrase_tokens(
    sample: _TokenizedSample, is_toxic: np.ndarray, word_priors: np.ndarray
) -> tuple[_TokenizedSample, np.ndarray]:
    """Add a token for each phrase whose lift exceeds every word prior in a toxic text containing it."""
    vocabulary, *columns = sample
    word_lengths = np.fromiter(map(len, vocabulary), np.int8, len(vocabulary))
    max_priors = np.zeros(len(is_toxic))
    np.maximum.at(max_priors, sample.text, word_priors[sample.word])
    class_ratio = is_toxic[sample.text].sum() / (~is_toxic[sample.text]).sum()
    word_ids, sentence_ids, text_ids = (
        column[word_lengths[sample.word] > 0] for column in columns
    )

    extended_vocabulary = list(vocabulary)
    prior_arrays = [word_priors]
    occurrences = [columns]
    first_pos, phrase_ids, phrase_lengths = (
        np.arange(len(word_ids), dtype=np.int32),
        word_ids,
        word_lengths[word_ids],
    )
    for n_words in range(2, _MAX_WORD_LENGTH + 1):
        last_pos = np.minimum(first_pos + n_words, len(word_ids)) - 1
        phrase_lengths = phrase_lengths + word_lengths[word_ids[last_pos]]
        is_valid = (first_pos + n_words <= len(word_ids)) & (
            sentence_ids[first_pos] == sentence_ids[last_pos]
        )
        is_valid &= phrase_lengths <= _MAX_WORD_LENGTH
        keys = (
            phrase_ids[is_valid].astype(np.int64) * len(vocabulary)
            + word_ids[last_pos[is_valid]]
        )
        order = np.argsort(keys, kind="stable")
        first_pos, phrase_lengths = (
            first_pos[is_valid][order],
            phrase_lengths[is_valid][order],
        )
        is_new, phrase_text_ids = (
            np.diff(keys[order], prepend=-1) > 0,
            text_ids[first_pos],
        )
        phrase_ids = np.cumsum(is_new, dtype=np.int32) - 1
        is_first_in_text = is_new | (np.diff(phrase_text_ids, prepend=-1) != 0)
        n_toxic = np.bincount(phrase_ids, is_first_in_text & is_toxic[phrase_text_ids])
        lift = n_toxic / (
            class_ratio
            * np.bincount(phrase_ids, is_first_in_text & ~is_toxic[phrase_text_ids])
            + 1
        )

        selected_ids = np.unique(
            phrase_ids[
                is_toxic[phrase_text_ids]
                & (lift[phrase_ids] > max_priors[phrase_text_ids])
            ]
        )
        is_selected = np.isin(phrase_ids, selected_ids)
        token_ids = (
            len(extended_vocabulary)
            + np.searchsorted(selected_ids, phrase_ids[is_selected])
        ).astype(np.int32)
        occurrences.append(
            [
                token_ids,
                sentence_ids[first_pos[is_selected]],
                phrase_text_ids[is_selected],
            ]
        )
        extended_vocabulary += [
            "".join(vocabulary[word_ids[i : i + n_words]])
            for i in first_pos[is_new][selected_ids]
        ]
        prior_arrays.append(lift[selected_ids])

        # Prune the search: a longer phrase cannot occur in more toxic texts than its prefix.
        is_extendable = np.isin(
            phrase_ids,
            phrase_ids[
                is_toxic[phrase_text_ids]
                & (n_toxic[phrase_ids] > max_priors[phrase_text_ids])
            ],
        )
        first_pos, phrase_ids, phrase_lengths = (
            first_pos[is_extendable],
            phrase_ids[is_extendable],
            phrase_lengths[is_extendable],
        )
    columns = map(np.concatenate, zip(*occurrences))
    return _TokenizedSample(
        np.array(extended_vocabulary, object), *columns
    ), np.concatenate(prior_arrays)


def _select_toxic_sentences(
    sample: _TokenizedSample, in_toxic_text: np.ndarray, word_priors: np.ndarray
) -> np.ndarray:
    """Return the token positions of sentences that reach at least half their toxic text's top prior.

    The remaining sentences of a toxic text may be benign, so they are left unlabeled.
    """
    token_priors = word_priors[sample.word]
    has_high_prior = in_toxic_text & (
        2 * token_priors >= _max_by_group(token_priors, sample.text)
    )
    return np.flatnonzero(np.isin(sample.sentence, sample.sentence[has_high_prior]))


def _fit_on_sentences(
    sample: _TokenizedSample,
    toxic_positions: np.ndarray,
    clean_texts: Sequence[bytes],
    n_clean: np.ndarray,
    margins: np.ndarray,
    n_landmarks: int,
    kernel: SubsequenceKernel,
) -> KernelMachine:
    """Alternate between fitting, reselecting witnesses, and mining hard negative words and phrases."""
    negatives = _top(np.flatnonzero(n_clean), n_clean, _HARD_NEGATIVES_PER_PASS // 4)
    machine, mined_phrases = None, set()
    for _ in range(_MINING_PASSES):
        if machine:
            mined_phrases |= _find_dominant_phrases(clean_texts, machine)
        phrase_counts = Counter(phrase for _, phrase in sorted(mined_phrases))
        token_margins = margins[sample.word[toxic_positions]]
        witness_counts = sample.holders(
            toxic_positions[
                token_margins
                == _max_by_group(token_margins, sample.sentence[toxic_positions])
            ]
        )
        witnesses = _top(
            np.flatnonzero(witness_counts), witness_counts, 2 * _HARD_NEGATIVES_PER_PASS
        )
        candidate_negatives = np.setdiff1d(
            np.flatnonzero(n_clean), negatives, assume_unique=True
        )
        negatives = np.concatenate(
            [negatives, _top(candidate_negatives, margins, _HARD_NEGATIVES_PER_PASS)]
        )

        landmarks = witnesses[: n_landmarks // 2]
        landmarks = np.union1d(
            landmarks, _top(negatives, margins, n_landmarks - len(landmarks))
        )
        machine = fit_kernel_machine(
            kernel,
            sample.vocabulary[landmarks],
            [
                *sample.vocabulary[np.concatenate([witnesses, negatives])],
                *phrase_counts,
            ],
            signs=np.repeat(
                [1.0, -1.0], [len(witnesses), len(negatives) + len(phrase_counts)]
            ),
            costs=_SVM_COST
            * np.r_[
                witness_counts[witnesses],
                n_clean[negatives],
                list(phrase_counts.values()),
            ],
        )
        margins = machine.margins(sample.vocabulary)
    return machine


def _find_dominant_phrases(
    texts: Sequence[bytes], machine: KernelMachine
) -> set[tuple[int, str]]:
    """Return the index and top phrase of each text in which a phrase outscores every word."""
    margin_cache = _build_margin_cache(machine, slot_bits=19)
    dominant_phrases = set()
    for start in range(0, len(texts), 100):
        phrases = _compute_top_margins(
            texts[start : start + 100], machine, margin_cache
        )[2]
        dominant_phrases |= {(start + i, phrase) for i, (_, phrase) in phrases.items()}
    return dominant_phrases


def _top(word_ids: np.ndarray, scores: np.ndarray, limit: int) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")[:limit]]


def _max_by_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the maximum of each element's group, aligned with `values`."""
    group_max = np.full(group_ids.max() + 1, -np.inf, values.dtype)
    np.maximum.at(group_max, group_ids, values)
    return group_max[group_ids]


def _normalize_word(word: str) -> list[str]:
    """Strip non-letters and case-fold a word, splitting it into overlapping windows if too long."""
    letters = _NON_LETTER_PATTERN.sub("", word).casefold()
    stride = _MAX_WORD_LENGTH // 2
    return [
        letters[i : i + _MAX_WORD_LENGTH]
        for i in range(0, max(len(letters) - stride, 1), stride)
    ]


def _collapse_spaced_letters(text: bytes) -> bytes:
    return _SPACED_LETTERS_PATTERN.sub(
        lambda match: b" " + match[0].replace(b" ", b""), b" " + text
    )


def _build_margin_cache(machine: KernelMachine, slot_bits: int = 22) -> WordCache:
    def compute_margins(words: list[str]) -> RaggedArray:
        forms = list(map(_normalize_word, words))
        counts = np.array(list(map(len, forms)), np.int64)
        return RaggedArray(machine.margins(list(chain.from_iterable(forms))), counts)

    return WordCache(compute_margins, slot_bits)


def _build_calibration_features(
    texts: Sequence[bytes], machine: KernelMachine, margin_cache: WordCache
) -> np.ndarray:
    """Return one feature row per text: top margins, log word count, and an intercept term."""
    top_margins, word_counts, _ = _compute_top_margins(texts, machine, margin_cache)
    return np.column_stack(
        [top_margins, np.log10(word_counts + 100), np.ones(len(texts))]
    )


def _compute_top_margins(
    texts: Sequence[bytes], machine: KernelMachine, margin_cache: WordCache
) -> tuple:
    """Return the top distinct margins (floored at -1), word counts and max-margin phrases per text.

    Phrases come from `find_max_margin_phrases`. Since they overlap, a phrase is included only if it
    has the text's highest margin, to avoid double-counting an insult.
    """
    margins, word_counts = margin_cache(list(map(_collapse_spaced_letters, texts)))
    top_margins = np.full((len(texts), _N_TOP_MARGINS), -1.0)
    for row, text_margins in zip(
        top_margins, np.split(margins, np.cumsum(word_counts))
    ):
        highest = sorted(set(text_margins[text_margins > -1].tolist()), reverse=True)[
            :_N_TOP_MARGINS
        ]
        row[: len(highest)] = highest
    normalized_texts = [
        _SYMBOL_PATTERN.sub("", text.decode(errors="replace")).casefold()
        for text in texts
    ]
    phrases = find_max_margin_phrases(
        machine, normalized_texts, top_margins[:, 0], _MAX_WORD_LENGTH
    )
    for text_id, (margin, _) in phrases.items():
        top_margins[text_id] = [margin, *top_margins[text_id, :-1]]
    return top_margins, word_counts, phrases


def _fit_logistic_regression(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit by Newton's method, with an L2 penalty to keep coefficients finite on separable data."""
    penalty = np.diag([0.1] * _N_TOP_MARGINS + [1.0, 1e-3])
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        hessian = (features.T * (probs * (1 - probs))) @ features + penalty
        coefficients += np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - penalty @ coefficients
        )
    return coefficients


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _logit(probability: float) -> float:
    return float(np.log((probability + 1e-9) / (1 - probability + 1e-9)))
