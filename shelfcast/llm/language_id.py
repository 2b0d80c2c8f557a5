"""Language identification with error-correcting output codes.

Each language is assigned a codeword, and each bit is predicted by a linear classifier over byte
n-grams. A text is assigned to the codeword with the lowest loss, with each bit weighted by its
accuracy for that language (Escalera, Pujol and Radeva, "Loss-weighted decoding", 2008). The
classifiers are fitted on a bounded sample; inference then runs map-side on untruncated documents.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import map_texts, broadcast_with_code
from shelfcast.llm.gathering import collect_stratified_sample

UNDETERMINED = "und"

_BUCKET_BITS = 12
_RIDGE_PENALTY = 0.1
_NON_LETTER_BYTES = bytes(code for code in range(128) if not chr(code).isalpha())
_LETTERS_ONLY_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _NON_LETTER_BYTES,
    string.ascii_lowercase.encode() + b" " * len(_NON_LETTER_BYTES),
)


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier.

    `codewords` and `trust` (the decoding weights) have shape (n_languages, n_bits), and `weights`
    has shape (n_buckets, n_bits). `sharpness` is the inverse softmax temperature.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0

    def chances(self, margins: np.ndarray) -> np.ndarray:
        """Convert (n_texts, n_bits) margins to (n_texts, n_languages) probabilities.

        Probabilities are a softmax over the negated codeword losses.
        """
        pos_weights = self.trust * (self.codewords > 0)
        neg_weights = self.trust * (self.codewords < 0)
        losses = np.exp(-margins) @ pos_weights.T + np.exp(margins) @ neg_weights.T
        exp_scores = np.exp(
            self.sharpness * (losses.min(axis=1, keepdims=True) - losses)
        )
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def codewords(n_languages: int) -> np.ndarray:
    """Build a code matrix of 1 and -1 in which any two rows differ in at least half their bits.

    Uses an exhaustive code (one bit per binary split) for up to six languages, and a Hadamard code
    otherwise.
    """
    language_ids = np.arange(n_languages)[:, None]
    if n_languages <= 6:
        bits = np.arange(1, max(2, 1 << (n_languages - 1))) >> language_ids
    else:
        bits = np.bitwise_count(
            np.arange(1, 1 << (n_languages - 1).bit_length()) & language_ids
        )
    return np.where(bits & 1, 1.0, -1.0)


def fit_language_id_model(
    docs: DataFrame, max_docs: int = 1200, max_bytes: int = 16 << 20
) -> LanguageIdModel:
    """Fit a model on a sample of the rows with a non-null `lang` and a letter in their `text`.

    The sample is limited to `max_docs` distinct texts and `max_bytes`, split equally across
    languages. If there is no training data, the model labels every text as undetermined.
    """
    examples = docs.filter(F.col("text").rlike(r"\p{L}")).selectExpr(
        "text", "lang AS label"
    )
    texts, labels = collect_stratified_sample(examples, max_docs, max_bytes)
    if not texts:
        return LanguageIdModel((), *[np.zeros((0, 0))] * 3)
    languages, label_ids = np.unique(labels * 2, return_inverse=True)
    codes = codewords(len(languages))
    # Augment the sample with an excerpt of each text so that the model also handles short texts.
    features = ngram_features(
        [*texts, *[_extract_excerpt(text, i) for i, text in enumerate(texts)]]
    )
    weights, loo_margins = _fit_bit_classifiers(features, codes[label_ids])

    is_correct = loo_margins * codes[label_ids] > 0
    bit_weights = np.array(
        [is_correct[label_ids == i].sum(axis=0) + 0.5 for i in range(len(languages))]
    )
    bit_weights /= bit_weights.sum(axis=1, keepdims=True)
    model = LanguageIdModel(tuple(languages.tolist()), codes, bit_weights, weights)

    def log_loss(candidate: LanguageIdModel) -> float:
        return -np.log(
            candidate.chances(loo_margins)[np.arange(len(label_ids)), label_ids] + 1e-9
        ).sum()

    return min((replace(model, sharpness=1.4**n) for n in range(12)), key=log_loss)


def identify_languages(
    docs: DataFrame, model: LanguageIdModel, min_lead: float = 0.5
) -> DataFrame:
    """Return `doc_id, lang_pred, score, runner_up, ambiguous` for each input row.

    `score` is the probability of `lang_pred`. A prediction is ambiguous if its score exceeds the
    runner-up's by less than `min_lead`; ties go to the first language in sorted order. Null texts
    and texts without letters are labelled `und` with score 0. Long texts are not truncated,
    duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = broadcast_with_code(docs.sparkSession, model)
    letter_pattern = regex.compile(r"\p{L}")
    columns = ("lang_pred", "score", "runner_up", "ambiguous")

    def select_language(text: bytes, probs: Sequence[float]) -> tuple:
        if not len(probs) or not letter_pattern.search(text.decode(errors="replace")):
            return UNDETERMINED, 0.0, None, True
        ranked = sorted(
            zip(probs, broadcast_model.value.languages), key=lambda pair: -pair[0]
        )
        (top_prob, language), (runner_up_prob, runner_up) = [*ranked, (0.0, None)][:2]
        return language, top_prob, runner_up, top_prob - runner_up_prob < min_lead

    def predict_batch(texts: list[bytes]) -> dict:
        classifier = broadcast_model.value
        probs = [()] * len(texts)
        if classifier.languages:
            probs = classifier.chances(
                ngram_features(texts) @ classifier.weights
            ).tolist()
        return dict(zip(columns, zip(*map(select_language, texts, probs))))

    schema = "lang_pred string, score double, runner_up string, ambiguous boolean"
    return map_texts(docs, predict_batch, schema)


def ngram_features(texts: Sequence[bytes]) -> np.ndarray:
    """Return square-rooted relative frequencies of hashed byte 2- to 4-grams (unit L2 norm)."""
    counts = np.zeros((len(texts), 1 << _BUCKET_BITS), np.float32)
    for row, text in zip(counts, texts):
        letters = b" " + text.translate(_LETTERS_ONLY_TABLE) + b"   "
        fourgrams = np.ndarray(len(letters) - 3, "<u4", letters, strides=(1,))
        fourgrams = fourgrams[fourgrams & 0xFFFF != 0x2020]
        for mask in (0xFFFF, 0xFFFFFF, 0xFFFFFFFF):
            buckets = (fourgrams & mask) * np.uint32(0x9E3779B1) >> (32 - _BUCKET_BITS)
            row += np.bincount(buckets, minlength=len(row))
    counts /= np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.sqrt(counts, out=counts)


def _extract_excerpt(text: bytes, index: int) -> bytes:
    words = text.split()
    middle = len(words) // 2
    return b" ".join(words[middle : middle + (2 << index % 4)])


def _fit_bit_classifiers(
    features: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one ridge classifier per bit and return the weights and leave-one-out (LOO) margins."""
    gram = features @ features.T
    gram[np.diag_indices_from(gram)] += _RIDGE_PENALTY
    inverse = np.linalg.inv(gram)
    dual_coefs = inverse @ bits.astype(np.float32)
    return features.T @ dual_coefs, bits - dual_coefs / np.diag(inverse)[:, None]
