"""Classify URLs by rule, falling back to the words in their host and path when no rule matches.

Names such as `freecasinobonus` are segmented by Viterbi search under a unigram model estimated from
the pages themselves. Multinomial naive Bayes then scores the words. Both models are fitted on all
rows. Their most frequent entries are broadcast, and the rest are looked up with a join.
"""

from __future__ import annotations

import copy
import functools
import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.batches import broadcast_with_code
from shelfcast.llm.gathering import filter_less_frequent, collect_most_frequent
from shelfcast.llm.text import ascii_lower, null_to_empty
from shelfcast.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Keywords that indicate adult, advertising, gambling, drug and fraud sites.
BLOCKLIST_WORDS = tuple(
    "ads adult bets betting casino escort gambling jackpot malware phishing pills poker porn"
    " roulette scam slots spam viagra warez xxx".split()
)
# Common words in site names, which may be missing from a non-English corpus.
SITE_WORDS = tuple(
    "best blog bonus book buy cheap city click club daily deals example farm forum free game games"
    " help home hot live mail media music news online play school shop site sport store tech top"
    " track travel video web wiki win world www".split()
)

_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_MAX_WORD_LENGTH = 24


class UrlRule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: str
    host: str
    path: str


class WordSegmenter:
    """Splits runs of letters into the most likely word sequence under a unigram model.

    Words missing from `counts` may be in the `rare_counts` table (`word, n`), whose counts sum to
    `n_rare`.
    """

    def __init__(
        self,
        counts: Mapping[str, float],
        rare_counts: DataFrame | None = None,
        n_rare: int = 0,
    ) -> None:
        self.log_total = math.log(math.fsum([*counts.values(), n_rare, 1]))
        self.costs = {word: self.log_total - math.log(n) for word, n in counts.items()}
        self.rare_counts = rare_counts

    def head(self) -> WordSegmenter:
        """Return a copy without the `rare_counts` DataFrame, so that it can be broadcast."""
        segmenter = copy.copy(self)
        segmenter.rare_counts = None
        return segmenter

    def cost(self, word: str) -> float:
        """Return the negative log-probability. Unknown words are 10x less likely per letter."""
        return self.costs.get(word) or self.log_total + len(word) * math.log(10)

    def split(
        self, letters: str, rare_entries: Iterable[tuple[str, int]] = ()
    ) -> list[str]:
        """Return the most likely words, given the `rare_counts` rows whose words occur in `letters`."""
        rare_costs = {word: self.log_total - math.log(n) for word, n in rare_entries}

        def get_cost(word: str) -> float:
            return rare_costs.get(word) or self.cost(word)

        # best[i] holds the minimum cost of letters[:i] and the start index of its last word.
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - _MAX_WORD_LENGTH), end)
            best.append(
                min(
                    (best[start][0] + get_cost(letters[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(letters)
        while end:
            words.append(letters[best[end][1] : end])
            end = best[end][1]
        return words[::-1]


class NaiveBayes(NamedTuple):
    """Models the log odds of blocking as `prior` plus a weight per occurrence of a known token.

    Tokens missing from `weights` may be in the `rare_weights` table (`token, weight`).
    """

    prior: float
    weights: dict[str, float]
    rare_weights: DataFrame | None = None

    def log_odds(
        self, tokens: Iterable[str], rare_entries: Iterable[tuple[str, float]] = ()
    ) -> float:
        fallback_weights = dict(rare_entries)
        return self.prior + sum(
            self.weights.get(t, fallback_weights.get(t, 0.0)) for t in tokens
        )


def fit_segmenter(
    pages_df: DataFrame,
    known_words: Sequence[str] = (*BLOCKLIST_WORDS, *SITE_WORDS),
    max_words: int = 200_000,
) -> WordSegmenter:
    """Count the words outside tags in the `html` column and collect the `max_words` most frequent.

    The rest stay in a scratch table, so the segmenter is only valid within the `scratch_scope`.
    Each of `known_words` is given a frequency of at least 1 in 10,000.
    """
    letter_runs = F.split(F.lower("html"), r"<[^<>]*>|[^\p{L}<]+|<")
    words_df = pages_df.select(F.explode(letter_runs).alias("word"))
    counts_df = (
        words_df.where(F.length("word").between(1, _MAX_WORD_LENGTH))
        .groupBy("word")
        .count()
    )
    counts_df = materialize(counts_df.toDF("word", "n"))
    top_words = collect_most_frequent(counts_df, max_words)
    is_known = F.col("word").isin(list(known_words))
    word_counts = dict(zip(top_words["word"].to_pylist(), top_words["n"].to_pylist()))
    word_counts |= dict(counts_df.where(is_known).collect())
    total = counts_df.agg(F.sum("n")).first()[0] or 0
    n_rare = total - sum(word_counts.values())
    min_count = total / 10_000 + 1
    word_counts |= {
        word: max(word_counts.get(word, 0), min_count) for word in known_words
    }
    return WordSegmenter(
        word_counts,
        filter_less_frequent(counts_df, top_words).where(~is_known) if n_rare else None,
        n_rare,
    )


def segment_urls(pages_df: DataFrame, segmenter: WordSegmenter) -> DataFrame:
    """Return `page_id, host, path` and `tokens` (such as `host:free` or `path:en`) for each row.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased.
    The path continues to the next `?` or `#`. Both are empty if the URL is null or has no `://`.
    Long URLs are not truncated, duplicate rows are preserved, other columns are ignored, and empty
    input produces no rows.
    """
    segmenter_broadcast = broadcast_with_code(pages_df.sparkSession, segmenter.head())

    def make_segment_fn() -> Callable:
        cached_split = functools.lru_cache(1 << 16)(segmenter_broadcast.value.split)

        def segment_url(
            host: str, path: str, rare_entries: list | None = None
        ) -> tuple:
            rare_words_by_run = dict(rare_entries or ())
            tokens = []
            for prefix, text in (("host", host), ("path", path)):
                for run in _find_letter_runs(text):
                    tokens += [
                        f"{prefix}:{word}"
                        for word in cached_split(
                            run, tuple(rare_words_by_run.get(run, ()))
                        )
                    ]
            return (tokens,)

        return segment_url

    host, path = (
        F.regexp_extract(null_to_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    urls_df = pages_df.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    if segmenter.rare_counts is not None:
        urls_df = _attach_rare_words(
            urls_df, segmenter.rare_counts, segmenter_broadcast
        )
    return _append_computed_columns(
        urls_df, make_segment_fn, "tokens array<string>"
    ).drop("rare")


def has_blocklisted_host_word(words: Sequence[str] = BLOCKLIST_WORDS) -> Column:
    """Check whether a segmented host contains any of `words`; a weak label for unlabeled URLs."""
    return F.arrays_overlap("tokens", F.lit([f"host:{word}" for word in words]))


def fit_naive_bayes(
    segmented_df: DataFrame,
    is_blocked: Column,
    max_tokens: int = 500_000,
    smoothing: float = 10.0,
) -> NaiveBayes:
    """Fit on all rows where `is_blocked` is not null and collect the `max_tokens` most frequent tokens.

    The rest stay in a scratch table, so the model is only valid within the `scratch_scope`.
    Tokens are deduplicated per host, so a site with a third of all pages still counts only once.
    Each class is smoothed with `smoothing` pseudo-counts from the pooled token distribution, so
    that rare tokens are not biased toward the minority class.
    """
    labeled_df = segmented_df.select(
        "host", "tokens", is_blocked.alias("blocked")
    ).dropna(subset="blocked")
    count_aggs = [F.count("*").alias("n"), F.count_if("blocked").alias("n_blocked")]
    n_hosts, n_blocked_hosts = (
        labeled_df.drop("tokens").distinct().agg(*count_aggs).first()
    )
    host_tokens_df = labeled_df.select(
        "host", "blocked", F.explode("tokens").alias("token")
    ).distinct()
    counts_df = materialize(host_tokens_df.groupBy("token").agg(*count_aggs))
    vocabulary_size, total, total_blocked = counts_df.agg(
        F.count("*"), F.sum("n"), F.sum("n_blocked")
    ).first()
    prior = math.log((n_blocked_hosts + 0.5) / (n_hosts - n_blocked_hosts + 0.5))
    if not vocabulary_size:
        return NaiveBayes(prior, {})

    n, n_blocked = F.col("n"), F.col("n_blocked")
    pseudo_count = smoothing * n / total
    blocked_likelihood = (n_blocked + pseudo_count) / (total_blocked + smoothing)
    weight = F.log(
        blocked_likelihood
        * (total - total_blocked + smoothing)
        / (n - n_blocked + pseudo_count)
    )
    weights_df = counts_df.select("token", "n", weight.alias("weight"))
    top_tokens = collect_most_frequent(weights_df, max_tokens)
    rare_weights_df = (
        filter_less_frequent(weights_df, top_tokens).drop("n")
        if len(top_tokens) < vocabulary_size
        else None
    )
    return NaiveBayes(
        prior,
        dict(zip(top_tokens["token"].to_pylist(), top_tokens["weight"].to_pylist())),
        rare_weights_df,
    )


def classify_urls(
    segmented_df: DataFrame, rules: Iterable[UrlRule], model: NaiveBayes
) -> DataFrame:
    """Add `rule`, `verdict` and the model's `log_odds` of blocking to segmented URLs.

    The longest matching rule takes precedence. Ties are broken by the longer host, then by block
    over allow. If no rule matches, the URL is blocked when its log odds are positive.
    """
    rules_by_host = {}
    for rule in rules:
        rules_by_host.setdefault(rule.host, []).append(rule)
    max_host_labels = max((host.count(".") + 1 for host in rules_by_host), default=0)
    classifier_broadcast = broadcast_with_code(
        segmented_df.sparkSession, (rules_by_host, model._replace(rare_weights=None))
    )

    def classify_url(
        host: str, path: str, tokens: list[str], rare_entries: list | None = None
    ) -> tuple:
        rules_by_host, model = classifier_broadcast.value
        host_labels = host.rsplit(".", max_host_labels)
        log_odds = model.log_odds(tokens, rare_entries or ())
        domains = (".".join(host_labels[i:]) for i in range(len(host_labels)))
        host_rules = (
            rule for domain in domains for rule in rules_by_host.get(domain, ())
        )
        if matching_rules := [
            rule for rule in host_rules if path.startswith(rule.path)
        ]:
            rule = max(
                matching_rules,
                key=lambda r: (len(r.host + r.path), len(r.host), r.verdict),
            )
            return rule.host + rule.path, rule.verdict, log_odds
        return None, BLOCK if log_odds > 0 else ALLOW, log_odds

    urls_df = segmented_df.select("page_id", "host", "path", "tokens")
    if model.rare_weights is not None:
        urls_df = _join_rare_entries(urls_df, "tokens", model.rare_weights)
    return _append_computed_columns(
        urls_df, lambda: classify_url, "rule string, verdict string, log_odds double"
    ).drop("rare")


def _find_letter_runs(text: str) -> list[str]:
    return _LETTERS_PATTERN.findall(text.lower())


def _attach_rare_words(
    urls_df: DataFrame, counts_df: DataFrame, segmenter_broadcast: Broadcast
) -> DataFrame:
    """Add `rare`, mapping each letter run in the host and path to the `counts_df` words it contains."""

    def extract_runs(host: str, path: str) -> tuple:
        return (_find_letter_runs(host) + _find_letter_runs(path),)

    def find_unknown_substrings(run: str) -> tuple:
        lengths = range(1, _MAX_WORD_LENGTH + 1)
        vocabulary = segmenter_broadcast.value.costs
        substrings = {
            run[i : i + length]
            for length in lengths
            for i in range(len(run) - length + 1)
        }
        return ([substring for substring in substrings if substring not in vocabulary],)

    urls_df = materialize(
        _append_computed_columns(urls_df, lambda: extract_runs, "runs array<string>")
    )
    runs_df = urls_df.select(F.explode("runs").alias("run")).distinct()
    # Key substrings by the run's hash, since runs may be long. A collision only adds unused words.
    runs_df = runs_df.select(F.xxhash64("run").alias("hash"), "run")
    matches_df = (
        _append_computed_columns(
            runs_df, lambda: find_unknown_substrings, "words array<string>"
        )
        .select("hash", F.explode("words").alias("word"))
        .join(counts_df.hint("shuffle_hash"), "word")
        .groupBy("hash")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "n"))).alias("words"))
    )
    return _join_rare_entries(
        urls_df, "runs", materialize(runs_df.join(matches_df, "hash").drop("hash"))
    ).drop("runs")


def _join_rare_entries(
    df: DataFrame, keys_column: str, lookup_df: DataFrame
) -> DataFrame:
    """Add `rare`, a map of the `lookup_df` (key, value) entries for the array `keys_column`, or null."""
    df = materialize(df.withColumn("row", F.monotonically_increasing_id()))
    matches_df = (
        df.select("row", F.explode(F.array_distinct(keys_column)).alias("key"))
        .join(lookup_df.toDF("key", "value").hint("shuffle_hash"), "key")
        .groupBy("row")
        .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("rare"))
    )
    return df.join(matches_df, "row", "left").drop("row")


def _append_computed_columns(
    df: DataFrame, make_row_fn: Callable[[], Callable], schema: str
) -> DataFrame:
    """Append the columns computed by a row function, which `make_row_fn` creates once per task.

    The row function receives every column except the first.
    """
    added_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(added_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_fn = make_row_fn()
        for batch in batches:
            results = pa.array(
                list(map(row_fn, *[c.to_pylist() for c in batch.columns[1:]])),
                result_type,
            )
            columns = [*batch.columns, *results.flatten()]
            yield pa.record_batch(columns, [*batch.schema.names, *result_type.names])

    return df.mapInArrow(process_partition, StructType([*df.schema, *added_schema]))
