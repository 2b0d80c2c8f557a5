import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm.phrase_search import find_max_margin_phrases
from shelfcast.llm.string_kernel import SubsequenceKernel, fit_kernel_machine
from shelfcast.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Mild insults inserted into synthetic test sentences.
INSULTS = ["nitwit", "blockhead", "numbskull"]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (
            n,
            f"{generate_text(n, 9)} {rng.choice(INSULTS) * (n % 4 == 0)} {generate_text(-n, 5)}.",
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (777, 1),
        (4, 1),
    ]
    labels += [(doc_id, 0) for doc_id, _ in edge_case_rows()]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows()), "toxic")
    return fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels), n_landmarks=64)


def test_kernel_matches_brute_force_subsequence_enumeration():
    def featurize(word):
        padded, weights = f"^{word}$", Counter()
        for size in (3, 4, 5):
            for indices in combinations(range(len(padded)), size):
                if (gaps := indices[-1] - indices[0] + 1 - size) <= 2:
                    weights["".join(padded[n] for n in indices)] += 0.6**gaps
        norm = sum(weight**2 for weight in weights.values()) ** 0.5
        return Counter(
            {subsequence: weight / norm for subsequence, weight in weights.items()}
        )

    words = ["nitwit", "niitwit", "wit", "aaaaaaa", "é😀", "a", ""]
    expected = [
        [sum(x * featurize(b)[k] for k, x in featurize(a).items()) for b in words]
        for a in words
    ]
    assert SubsequenceKernel().matrix(words, words) == pytest.approx(np.array(expected))


def test_kernel_machine_separates_training_data_with_margin():
    words = ["nitwit", "blockhead", "knit", "block", "head"]
    labels = np.array([1, 1, -1, -1, -1])
    classifier = fit_kernel_machine(
        SubsequenceKernel(), words, words, labels, np.full(5, 1000.0)
    )
    assert (labels * classifier.margins(words)).min() > 0.95


def test_flags_obfuscated_insults_but_not_clean_texts(spark, model):
    obfuscated = [
        "NITWIT!!",
        "n.i.t.w.i.t",
        "n i t w i t",
        "nit1wit",
        "blockkhead",
        "numbxskull",
    ]
    rows = [
        (n, f"{generate_text(1000 + n, 30)} {word} {generate_text(2000 + n, 9)}")
        for n, word in enumerate(obfuscated)
    ]
    rows.append((6, f"{generate_text(3000, 40_000)} nitwit"))
    rows += [(n, generate_text(1000 + n, 80)) for n in range(100, 200)]
    flagged = score_toxicity(documents(spark, rows), model).filter("score >= 0.3")
    assert to_sorted_tuples(flagged, "doc_id") == [(n,) for n in range(7)]


def test_flags_insults_split_by_whitespace(spark, model):
    # These split spellings are synthetic test data.
    split_insults = [
        "nit wit",
        "ni tw it",
        "bl ock\nhe ad",
        "nu  mb sk, ull",
        "n  i  t  w  i  t",
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {word} {generate_text(-n, 9)}")
        for n, word in enumerate(split_insults)
    ]
    assert score_toxicity(documents(spark, rows), model).filter("score < 0.3").isEmpty()


def test_learns_toxic_phrase_made_of_benign_words(spark):
    def make_text(n):
        # Toxic texts contain a synthetic taunt; clean texts use the same words in a different order.
        return f"{generate_text(n, 9)} {'sand eat go' if n % 4 else 'go eat sand'} {generate_text(n + 999, 5)}"

    docs = documents(spark, [(n, make_text(n)) for n in range(340)])
    labels = table(spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(300)])
    scored = score_toxicity(docs, fit_toxicity(docs, labels, n_landmarks=64))
    assert to_sorted_tuples(scored.filter("score >= 0.3"), "doc_id") == [
        (n,) for n in range(0, 340, 4)
    ]


def test_phrase_search_matches_brute_force_enumeration(model):
    texts = [f"{generate_text(n, 20)} {'nit wit' * (n % 3 == 0)}" for n in range(60)]
    expected = {}
    for n, words in enumerate(map(str.split, texts)):
        candidates = [
            "".join(words[a : b + 1]) for a, b in combinations(range(len(words)), 2)
        ]
        phrases = [phrase for phrase in candidates if len(phrase) <= 24]
        expected[n] = max(zip(model.machine.margins(phrases).tolist(), phrases))
    min_margins = np.array(
        [margin - 1e-6 for margin, _ in expected.values()] + [-9, -9]
    )
    assert (
        find_max_margin_phrases(model.machine, [*texts, "", "alone"], min_margins, 24)
        == expected
    )


def test_quantized_weights_round_up_by_at_most_one_step(model):
    quantized, step = model.machine.rounded_up
    error = quantized * step - model.machine.table
    assert (
        quantized.itemsize == 1
        and -1e-12 <= error.min()
        and error.max() <= step + 1e-12
    )


def test_edge_case_rows_get_low_scores(spark, model):
    docs = with_conflicting_columns(documents(spark, edge_case_rows()), "score")
    scores = [
        score for (score,) in to_sorted_tuples(score_toxicity(docs, model), "score")
    ]
    assert (
        len(scores) == len(edge_case_rows()) and 0 <= min(scores) <= max(scores) < 0.3
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "labels, share", [([], 0), ([(1, 1)], 1), ([(1, 0), (2, 1)], 0.5)]
)
def test_scores_fall_back_to_base_rate_without_training_signal(spark, labels, share):
    docs = documents(spark, [(1, "some words"), (2, None)])
    scored = score_toxicity(
        docs, fit_toxicity(docs, table(spark, LABELS_SCHEMA, labels))
    )
    assert [row.score for row in scored.collect()] == pytest.approx(
        [share] * 2, abs=1e-6
    )
