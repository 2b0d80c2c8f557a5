import math
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm import url_filter
from shelfcast.llm.queries import URL_RULES
from shelfcast.llm.url_filter import ALLOW, BLOCK, NaiveBayes, UrlRule, WordSegmenter
from shelfcast.sources.scratch import materialize
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import table, to_sorted_tuples

# All URLs in this file are synthetic test data.
PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML = "<p class='xxxx'>Essex downloads: garden recipes, <b>alphabets</b> and more recipes</p>"


def make_pages_df(spark, urls):
    return table(
        spark,
        PAGES_SCHEMA,
        [(n, url, HTML if n % 5 else None) for n, url in enumerate(urls)],
    )


@given(st.text("abc", max_size=9))
def test_viterbi_finds_minimum_cost_segmentation(text):
    segmenter = WordSegmenter({"a": 9, "ab": 5, "bc": 4, "cab": 2, "abca": 1})
    positions = range(1, len(text))
    boundary_sets = (
        boundaries
        for n in range(len(text) + 1)
        for boundaries in combinations(positions, n)
    )
    splits = (
        [text[a:b] for a, b in pairwise([0, *boundaries, len(text)]) if b]
        for boundaries in boundary_sets
    )
    words = segmenter.split(text)
    assert "".join(words) == text
    min_cost = min(sum(map(segmenter.cost, split)) for split in splits)
    assert sum(map(segmenter.cost, words)) == pytest.approx(min_cost)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://WWW.Example.com/en/1?x=/y": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.c.example.com/en/#top": (
            "a.b.c.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
        "x://É.net/es/a://b\n": ("É.net", "/es/a://b\n", "net/es/", BLOCK),
        "http://tie.org/": ("tie.org", "/", "tie.org/", BLOCK),
        "http://example.com?/en/": ("example.com", "", None, BLOCK),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, BLOCK),
        "http://a/" + "z" * 9000: ("a", "/" + "z" * 9000, None, BLOCK),
        "example.com/en/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    rules = [*URL_RULES, UrlRule(BLOCK, "tie.org", "/"), UrlRule(ALLOW, "tie.org", "/")]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, cases), "host", "tokens", "verdict"
    )
    segmented_df = url_filter.segment_urls(pages_df, WordSegmenter({}))
    classified_df = url_filter.classify_urls(
        segmented_df, rules, NaiveBayes(prior=1.0, weights={})
    )
    expected = [(n, *outcome) for n, outcome in enumerate(cases.values())]
    assert (
        to_sorted_tuples(classified_df, "page_id", "host", "path", "rule", "verdict")
        == expected
    )


def test_tokens_learned_from_blocklisted_hosts_block_unseen_hosts(spark):
    urls = [
        f"http://{name}.test/garden/recipes" for name in generate_text(1, 60).split()
    ]
    urls += [
        f"http://{word}bonus.test/win"
        for word in ("casino", "poker", "freebets", "hotslots")
    ]
    urls += ["http://www.gardenrecipes.test/win"] * 200
    pages_df = make_pages_df(spark, urls)
    segmenter = url_filter.fit_segmenter(pages_df)
    assert "xxxx" not in segmenter.costs
    segmented_df = url_filter.segment_urls(pages_df, segmenter)
    model = url_filter.fit_naive_bayes(
        segmented_df, url_filter.has_blocklisted_host_word()
    )

    unseen_urls = [
        "http://bestbonusclub.test/win",
        "http://alphabetsdownloads.test/essexrecipes",
    ]
    classified_df = url_filter.classify_urls(
        url_filter.segment_urls(make_pages_df(spark, unseen_urls), segmenter), [], model
    )
    assert [
        (" ".join(tokens), verdict)
        for _, tokens, verdict in to_sorted_tuples(
            classified_df, "page_id", "tokens", "verdict"
        )
    ] == [
        ("host:best host:bonus host:club host:test path:win", BLOCK),
        ("host:alphabets host:downloads host:test path:essex path:recipes", ALLOW),
    ]


def test_weights_are_smoothed_log_ratios_counted_once_per_host(spark):
    rows = [("a", ["x", "y"], True)] * 50 + [("b", ["y"], False), ("c", ["z"], None)]
    segmented_df = table(spark, "host string, tokens array<string>, bad boolean", rows)
    model = url_filter.fit_naive_bayes(segmented_df, segmented_df.bad, smoothing=3)
    assert model.prior == 0
    assert model.weights == pytest.approx(
        {"x": math.log(0.4 / 0.25), "y": math.log(0.6 / 0.75)}
    )


@pytest.mark.parametrize("limit", [0, 3])
def test_results_are_independent_of_broadcast_limit(spark, limit):
    urls = [
        "http://essexcasino.test/gardenalphabets",
        "http://downloadsgarden.test/essex/essex",
    ]
    pages_df = make_pages_df(spark, [None, *urls, "http://é.test/" + "essexgarden" * 9])
    pages_df = pages_df.union(pages_df)

    def classify(broadcast_limit):
        segmenter = url_filter.fit_segmenter(
            pages_df, ["casino", "alphabets"], max_words=broadcast_limit
        )
        segmented_df = materialize(url_filter.segment_urls(pages_df, segmenter))
        model = url_filter.fit_naive_bayes(
            segmented_df, url_filter.has_blocklisted_host_word(), broadcast_limit
        )
        classified_df = url_filter.classify_urls(segmented_df, [], model)
        return to_sorted_tuples(
            classified_df, "page_id", "tokens", "verdict", "log_odds"
        )

    actual = classify(limit)
    assert (
        actual[2][1]
        == "host:essex host:casino host:test path:garden path:alphabets".split()
    )
    assert actual == classify(1000)


def test_empty_input_returns_empty_result(spark):
    pages_df = make_pages_df(spark, [])
    segmented_df = url_filter.segment_urls(pages_df, url_filter.fit_segmenter(pages_df))
    model = url_filter.fit_naive_bayes(
        segmented_df, url_filter.has_blocklisted_host_word()
    )
    assert url_filter.classify_urls(segmented_df, URL_RULES, model).isEmpty()
