from itertools import combinations

import numpy as np
import pytest

from shelfcast.llm.gathering import collect_stratified_sample, collect_most_frequent
from shelfcast.llm.language_id import (
    LanguageIdModel,
    codewords,
    fit_language_id_model,
    identify_languages,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import table, to_sorted_tuples

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables for three synthetic languages.
LANGUAGES = {
    "aa": "ka lo mi ren tu an".split(),
    "bb": "ka sch ber ung ö an".split(),
    "cc": "да ли мо ре ка ан".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in LANGUAGES.items()
        for n in range(40)
    ]
    rows += [
        (1, None, "dd"),
        (2, "123", "dd"),
        (3, generate_text(1, 50), None),
        rows[0],
    ]
    return fit_language_id_model(
        with_conflicting_columns(table(spark, LABELLED_SCHEMA, rows), "lang_pred")
    )


@pytest.mark.parametrize("n_languages", [2, 4, 6, 7, 30])
def test_codeword_hamming_distance_is_at_least_half_the_length(n_languages):
    codes = codewords(n_languages)
    assert all(2 * (a != b).sum() >= codes.shape[1] for a, b in combinations(codes, 2))


def test_decoding_corrects_bit_errors():
    codes = codewords(5)
    decoder = LanguageIdModel(
        tuple("abcde"), codes, np.full(codes.shape, 1 / 15), np.zeros(0)
    )
    corrupted = codes * np.repeat([-1, 1], [3, 12])
    assert decoder.chances(corrupted).argmax(axis=1).tolist() == [0, 1, 2, 3, 4]


def test_predicts_language_of_unseen_texts(spark, model):
    labels = list(LANGUAGES) * 30
    rows = [
        (n, generate_text(500 + n, 12 + n, LANGUAGES[lang]))
        for n, lang in enumerate(labels)
    ]
    rows.append(
        (
            90,
            f"{generate_text(1, 300, LANGUAGES['aa'])} {generate_text(2, 30_000, LANGUAGES['bb'])}",
        )
    )
    predictions = identify_languages(documents(spark, rows), model)
    expected = [(n, lang, False) for n, lang in enumerate([*labels, "bb"])]
    assert to_sorted_tuples(predictions, "doc_id", "lang_pred", "ambiguous") == expected


def test_even_language_mix_is_ambiguous(spark, model):
    def mixed_text(n):
        return f"{generate_text(1, n, LANGUAGES['aa'])} {generate_text(2, 400 - n, LANGUAGES['bb'])}"

    predictions = identify_languages(
        documents(spark, [(n, mixed_text(n)) for n in range(400)]), model
    )
    ambiguous_rows = predictions.filter("ambiguous").collect()
    assert ambiguous_rows and all(150 < row.doc_id < 250 for row in ambiguous_rows)
    assert all({row.lang_pred, row.runner_up} == {"aa", "bb"} for row in ambiguous_rows)


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(), (1, "12 ½ 😀 !")]
    predictions = identify_languages(
        with_conflicting_columns(documents(spark, rows), "score"), model
    )
    assert to_sorted_tuples(predictions.filter("lang_pred = 'und'"), "doc_id") == [
        (1,),
        (9000,),
        (9001,),
        (9002,),
    ]
    assert predictions.filter("score BETWEEN 0 AND 1").count() == len(rows)
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    "rows, expected", [([], "und"), ([(1, "one text", "aa")], "aa")]
)
def test_fewer_than_two_languages(spark, rows, expected):
    trivial_model = fit_language_id_model(table(spark, LABELLED_SCHEMA, rows))
    assert (
        identify_languages(documents(spark, [(1, "word")]), trivial_model)
        .first()
        .lang_pred
        == expected
    )


def test_stratified_sample_is_bounded_deduplicated_and_order_independent(spark):
    rows = [(generate_text(n, 20), "many") for n in range(900)] + [
        ("copy", "many")
    ] * 900
    rows += [("rare", "few"), ("x" * 2000, "few"), ("unlabelled", None)]
    samples = [
        collect_stratified_sample(
            table(spark, "text string, label string", ordered_rows), 40, 3000
        )
        for ordered_rows in (rows, rows[::-1])
    ]
    texts, labels = samples[0]
    assert samples[1] == samples[0] and len(set(texts)) == len(texts)
    assert labels.count("few") == 1 and 5 < labels.count("many") <= 20
    assert sum(map(len, texts)) <= 1504


def test_collect_most_frequent_never_exceeds_limit(spark):
    counts = table(
        spark, "word string, n bigint", [("c", 2), ("a", 9), ("b", 2), ("d", 1)]
    )
    actual = [
        collect_most_frequent(counts, limit)["word"].to_pylist() for limit in (0, 2, 3)
    ]
    assert actual == [[], ["a"], ["a", "b", "c"]]
