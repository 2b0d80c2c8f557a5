import math
import random

import numpy as np
import pytest

from shelfcast.llm import window_network as network
from shelfcast.llm.lm_scoring import fit_masked_model, score_documents
from tests.llm.corpora import (
    split_on_whitespace,
    documents,
    in_order,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples


def generate_cyclic_text(start, n_words):
    """Return consecutive words from a synthetic 50-word vocabulary, wrapping around at the end."""
    return [f"w{(start + n) % 50}" for n in range(n_words)]


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, " ".join(generate_cyclic_text(n, 500 + n))) for n in range(900)]
    )
    return fit_masked_model(docs, n_merges=2)


def random_network():
    rng = np.random.default_rng(1)
    parameters = network.init_parameters(np.ones(network.N_SYMBOLS), 1)
    return parameters + rng.normal(0, 0.3, len(parameters)), rng.integers(0, 1024, 60)


def test_gradient_matches_finite_differences():
    parameters, symbols = random_network()
    positions = np.arange(2, 58)
    gradient = network.ForwardPass(parameters, symbols, positions).gradient()
    for layer in range(len(network.Layers._fields)):
        step = np.zeros_like(parameters)
        layer_step = network.split_layers(step)[layer]
        layer_step[:] = np.random.default_rng(layer).normal(0, 1e-6, layer_step.shape)
        logp_minus, logp_plus = (
            network.log_chances(parameters + s, symbols, positions)
            for s in (-step, step)
        )
        assert (logp_minus - logp_plus).sum() / 2 == pytest.approx(
            gradient @ step, rel=1e-4
        )


def test_masked_distribution_is_normalized_and_uses_left_and_right_context():
    parameters, _ = random_network()

    def probabilities(left, right):
        symbols = np.tile([left, 5, 0, 6, right], (network.N_SYMBOLS, 1))
        symbols[:, 2] = np.arange(network.N_SYMBOLS)
        return np.exp(
            network.log_chances(
                parameters, symbols.ravel(), np.arange(2, symbols.size, 5)
            )
        )

    assert probabilities(1, 2).sum() == pytest.approx(1)
    assert not np.allclose(probabilities(1, 2), probabilities(3, 2))
    assert not np.allclose(probabilities(1, 2), probabilities(1, 3))


def test_fluent_text_has_lower_perplexity_than_shuffled_or_unseen_words(spark, model):
    fluent = generate_cyclic_text(7, 200)
    texts = [
        fluent,
        random.Random(1).sample(fluent, 200),
        [f"new{n}" for n in range(200)],
    ]
    scored = score_documents(documents(spark, enumerate(map(" ".join, texts))), model)
    (_, fluent_ppl), (_, shuffled_ppl), (_, unseen_ppl) = to_sorted_tuples(
        scored, "doc_id", "pseudo_perplexity"
    )
    assert fluent_ppl < 2 and 50 < shuffled_ppl < unseen_ppl


def test_score_sums_all_tokens_independently_of_other_documents(spark, model):
    rows = [*edge_case_rows(), (1, " ".join(generate_cyclic_text(0, 30)))]

    def score_single_text(text):
        symbols, positions, _, log_shares = model.encode([(text or "").encode()])
        return (
            network.log_chances(model.parameters, symbols, positions) + log_shares
        ).sum()

    scored = score_documents(
        with_conflicting_columns(documents(spark, rows), "n_tokens"), model
    )
    expected = in_order(
        (n, len(split_on_whitespace(text)), score_single_text(text)) for n, text in rows
    )
    for (*actual, perplexity), (doc_id, n_tokens, total) in zip(
        to_sorted_tuples(scored), expected, strict=True
    ):
        assert actual == [doc_id, n_tokens, pytest.approx(total, rel=1e-4)]
        assert perplexity == (
            pytest.approx(math.exp(-total / n_tokens), 1e-3) if n_tokens else None
        )


def test_out_of_vocabulary_words_split_symbol_probability_by_count(spark):
    docs = documents(spark, [(1, "the " * 9 + "aing bing bing cing"), (2, None)])
    small_model = fit_masked_model(docs, max_words=1, n_merges=1)
    shares = {
        "THE": 1,
        "aing": 1 / 5,
        "bing": 2 / 5,
        "unseening": 1 / 5,
        "bing the BING": 4 / 25,
    }
    scored = score_documents(documents(spark, enumerate(shares)), small_model)
    for (_, _, total, _), (text, share) in zip(
        to_sorted_tuples(scored), shares.items(), strict=True
    ):
        symbol_logp = network.log_chances(
            small_model.parameters, *small_model.encode([text.encode()])[:2]
        ).sum()
        assert math.exp(total - symbol_logp) == pytest.approx(share)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rows = [(n, f"common{n} " * 9 + f"rare{n} " * (1 + n % 7)) for n in range(800)]
    docs = documents(spark, rows)
    small_model, full_model = (
        fit_masked_model(docs, max_words=n, n_epochs=0) for n in (850, 1600)
    )
    eval_docs = documents(
        spark, [*rows, rows[3], (3, rows[5][1]), (None, rows[6][1]), *edge_case_rows()]
    )
    actual, expected = (
        to_sorted_tuples(score_documents(eval_docs, model))
        for model in (small_model, full_model)
    )
    assert len(small_model.listed) == 800
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-5
    )


def test_model_fit_on_empty_corpus_returns_finite_scores(spark):
    empty_model = fit_masked_model(documents(spark, []), n_merges=1)
    assert score_documents(documents(spark, []), empty_model).isEmpty()
    assert math.isfinite(
        score_documents(documents(spark, [(1, "a b")]), empty_model).first()[2]
    )
