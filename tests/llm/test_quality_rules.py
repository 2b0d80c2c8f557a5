import random
from collections import Counter

from shelfcast.llm import quality_rules
from shelfcast.llm.quality_rules import (
    BASE_POLICY,
    CURRENT_POLICY,
    compute_quality_metrics,
    rule_mask,
)
from tests.llm.corpora import (
    split_on_whitespace,
    documents,
    in_order,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, to_sorted_tuples

# Synthetic samples of clean and low-quality text.
CLEAN_TEXT = generate_text(1, 200)
SYMBOL_HEAVY_TEXT = " ".join(word + "###" for word in CLEAN_TEXT.split())
SAMPLE_TEXTS = [
    CLEAN_TEXT,
    generate_text(2, 49),
    "buy it now " * 40,
    SYMBOL_HEAVY_TEXT,
    CLEAN_TEXT.upper(),
    SYMBOL_HEAVY_TEXT.upper(),
    None,
]


def compute_expected_metrics(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "A",
        "b",
        "é",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(200)))) for n in range(300)
    ]
    rows += edge_case_rows()
    metrics = compute_quality_metrics(
        with_conflicting_columns(documents(spark, rows), "n_words", "failed_bits")
    )
    expected = in_order(
        (doc_id, *compute_expected_metrics(text)) for doc_id, text in rows
    )
    assert (
        to_sorted_tuples(metrics, "doc_id", *quality_rules.METRIC_COLUMNS[:5])
        == expected
    )


def test_stored_metrics_can_be_reused_across_policies(spark, tmp_path):
    docs = documents(spark, enumerate(SAMPLE_TEXTS))
    metrics = quality_rules.write_quality_metrics(docs, str(tmp_path / "ledger"))
    failures = [
        [],
        ["too_short"],
        ["repeated_words", "word_length"],
        ["symbols"],
        ["shouting"],
    ]
    failures += [["symbols", "shouting"], ["too_short"]]
    expected = [(n, rule_mask(*rule_names)) for n, rule_names in enumerate(failures)]
    assert to_sorted_tuples(metrics, "doc_id", "failed_bits") == expected

    def passing_ids(policy):
        return [
            n
            for (n,) in to_sorted_tuples(
                quality_rules.apply_policy(metrics, policy).filter("kept"), "doc_id"
            )
        ]

    assert (passing_ids(BASE_POLICY), passing_ids(CURRENT_POLICY)) == (
        [0, 3, 4, 5],
        [0],
    )
    changes = quality_rules.compare_policies(metrics, BASE_POLICY, CURRENT_POLICY)
    newly_dropped = changes.filter("kept_before AND NOT kept_after")
    assert to_sorted_tuples(newly_dropped, "n_docs", "failed_bits") == [
        (3, rule_mask("symbols", "shouting"))
    ]


def test_ablations_count_documents_affected_by_toggling_each_rule(spark):
    metrics = compute_quality_metrics(documents(spark, enumerate(SAMPLE_TEXTS)))
    current_ablations = {
        rule: stats
        for rule, *stats in to_sorted_tuples(
            quality_rules.compute_rule_ablations(metrics)
        )
    }
    assert current_ablations["symbols"] == [True, 2, 1, 200]
    assert current_ablations["too_short"] == [True, 2, 2, 49]
    assert current_ablations["repeated_words"] == [True, 1, 0, 0]
    base_ablations = {
        rule: stats
        for rule, *stats in to_sorted_tuples(
            quality_rules.compute_rule_ablations(metrics, BASE_POLICY)
        )
    }
    assert base_ablations["symbols"] == [False, 2, 2, 400]


def test_filter_preserves_columns_and_computes_metrics_once(spark):
    docs = with_conflicting_columns(
        documents(spark, enumerate(SAMPLE_TEXTS)), "failed_bits", "n_words"
    )
    filtered = quality_rules.drop_low_quality(docs)
    assert filtered.collect() == docs.filter("doc_id = 0").collect()
    assert (
        get_physical_plan(filtered).count("regexp_extract_all")
        == get_physical_plan(filtered).count("sort_array")
        == 1
    )


def test_empty_input_returns_no_metrics(spark):
    metrics = compute_quality_metrics(documents(spark, []))
    assert metrics.isEmpty() and quality_rules.compute_rule_ablations(metrics).isEmpty()
