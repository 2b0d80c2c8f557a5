"""Exact Jaccard self-join on word shingles, producing near-duplicate clusters and link counts.

1. Deduplicate texts with identical shingle sets, so exact duplicates add no further cost.
2. Group candidates by size band and by their rarest shingles (prefix filtering), which similar
   sets must share. Most sets fall into no group.
3. Compare each group in tiles using only hashed bitmap signatures, whose popcounts give an upper
   bound on the overlap (Sandes et al., "Bitmap Filter", 2020).
4. Compute sorted shingles for the remaining candidates and intersect them exactly, again in tiles.
5. Merge the per-tile spanning forests into connected components.
6. If link counts are requested, run another tiled comparison within each component.

Candidates are never sampled or capped. Shingles are compared by 64-bit hash, sets by 128-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import (
    map_texts,
    segment_ids,
    places,
    iter_text_batches,
    broadcast_with_code,
    tally,
    to_utf8,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.gathering import collect_most_frequent
from shelfcast.llm.shingles import JaccardSimilarity
from shelfcast.llm.text import wrap_in_struct, join_by_key, row_key
from shelfcast.llm.tiles import (
    explode_candidate_bands,
    cluster_within_groups,
    count_neighbors,
)
from shelfcast.operators.joins import join_lookup, split_by_bloom_filter
from shelfcast.sources.scratch import materialize, releasing_scratch

_FINGERPRINT_COLUMNS = ["print_high", "print_low"]


@releasing_scratch
def near_copy_classes(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    max_common_shingles: int = 1 << 18,
    block_sets: int = 256,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, key, is_representative` for each input row.

    `component_id` is the smallest id in the near-duplicate cluster, and that document is the
    cluster's representative. Words are split on whitespace, with A-Z lower-cased. Rows with no
    words or a null id never match. Rows with the same id are evaluated independently, and duplicate
    rows get the same cluster. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.

    The last two arguments affect performance only: `max_common_shingles` limits how many frequent
    shingles are broadcast to keep them out of prefixes, and `block_sets` is the number of sets on
    each side of a tile.
    """
    rows = _assign_clusters(docs, similarity, max_common_shingles, block_sets)
    is_representative = (F.col("root") == F.col("key")).alias("is_representative")
    return rows.select(*_cluster_columns(), "key", is_representative)


@releasing_scratch
def count_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    max_common_shingles: int = 1 << 18,
    block_sets: int = 256,
) -> DataFrame:
    """Return `doc_id, n_shingles, component_id, n_links` for each input row.

    The first three columns are the same as in `near_copy_classes`. `n_links` is the exact number
    of other rows that a row matches, including duplicate texts and rows, or 0 if it has no words or
    a null id. It distinguishes a cluster's central members from peripheral ones. Exact duplicates
    are counted without being compared, but the distinct sets in a cluster are compared pairwise,
    so runtime is quadratic in their number.
    """
    rows = materialize(
        _assign_clusters(docs, similarity, max_common_shingles, block_sets)
    )
    agg_exprs = [F.min("key").alias("key"), F.count("*").alias("weight")]
    sets = materialize(
        rows.where(_is_matchable())
        .groupBy(*_FINGERPRINT_COLUMNS, "size", "root")
        .agg(*agg_exprs)
    )

    multi_set_roots = sets.where("key != root").select("root").distinct()
    linked_sets = materialize(join_lookup(sets, multi_set_roots, ["root"], "semi"))
    label = F.xxhash64("root").alias("label")
    members = linked_sets.select(
        label, explode_candidate_bands(similarity), "key", "weight"
    )
    shingles = materialize(
        _compute_shingles_for_keys(docs, linked_sets.select("key"), similarity)
    )
    neighbor_counts = count_neighbors(members, shingles, similarity, block_sets)

    n_links = F.col("weight") - 1 + F.coalesce("n_partners", F.lit(0))
    links_per_set = sets.join(neighbor_counts, "key", "left").select(
        *_FINGERPRINT_COLUMNS, n_links.alias("n_links")
    )
    links_per_row = (
        F.when(_is_matchable(), F.col("n_links")).otherwise(0).alias("n_links")
    )
    return join_lookup(rows, links_per_set, _FINGERPRINT_COLUMNS).select(
        *_cluster_columns(), links_per_row
    )


def drop_near_copies(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one representative per `near_copy_classes` cluster."""
    clusters = near_copy_classes(docs, similarity)
    key_counts = clusters.groupBy("key", "is_representative").count()
    duplicate_keys = materialize(
        key_counts.where(~F.col("is_representative") | (F.col("count") > 1))
    )
    candidates, unaffected = split_by_bloom_filter(
        wrap_in_struct(docs, row_key()), duplicate_keys, ["key"]
    )
    deduplicated = join_by_key(candidates, duplicate_keys, "anti").unionByName(
        unaffected
    )
    duplicated_representatives = duplicate_keys.where("is_representative")
    if not duplicated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            candidates.join(duplicated_representatives, "key", "semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def _is_matchable() -> Column:
    return (F.col("size") > 0) & F.col("key.doc_id").isNotNull()


def _cluster_columns() -> list[Column]:
    aliases = {
        "key.doc_id": "doc_id",
        "size": "n_shingles",
        "root.doc_id": "component_id",
    }
    return [F.col(source).alias(name) for source, name in aliases.items()]


def _assign_clusters(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    max_common_shingles: int,
    block_sets: int,
) -> DataFrame:
    """Return each input row's `key`, shingle set fingerprint and `size`, and cluster `root`."""
    profiles = materialize(_profile_documents(docs, similarity))
    agg_exprs = [
        F.min("key").alias("key"),
        *[F.first(name).alias(name) for name in ("size", "signature")],
    ]
    sets = materialize(
        profiles.where(_is_matchable()).groupBy(*_FINGERPRINT_COLUMNS).agg(*agg_exprs)
    )

    members = (
        _compute_prefix_labels(docs, similarity, max_common_shingles)
        .join(sets, "print_high")
        .select("label", explode_candidate_bands(similarity), "key")
    )
    candidate_edges = cluster_within_groups(
        members, sets.drop(*_FINGERPRINT_COLUMNS), similarity, block_sets
    )

    endpoints = F.explode(F.array("key", "root")).alias("key")
    candidates = materialize(
        candidate_edges.select(F.xxhash64("root").alias("label"), "band", endpoints)
    )
    shingles = materialize(
        _compute_shingles_for_keys(
            docs, candidates.select("key").distinct(), similarity
        )
    )
    edges = cluster_within_groups(candidates, shingles, similarity, block_sets)

    components = connected_components(edges.select("key", "root"))
    roots = sets.join(components, "key", "left").select(
        *_FINGERPRINT_COLUMNS, F.coalesce("root", "key").alias("root")
    )
    root = F.when(_is_matchable(), F.col("root")).otherwise(F.col("key")).alias("root")
    return profiles.join(roots, _FINGERPRINT_COLUMNS, "left").select(
        "key", *_FINGERPRINT_COLUMNS, "size", root
    )


def _compute_fingerprints(sets: list[np.ndarray]) -> np.ndarray:
    digests = b"".join(xxhash.xxh3_128_digest(shingles) for shingles in sets)
    return np.frombuffer(digests, "<i8").reshape(-1, 2).T


def _compute_set_stats(sets: list[np.ndarray], similarity: JaccardSimilarity) -> dict:
    return {
        "size": list(map(len, sets)),
        "signature": list(map(similarity.signature, sets)),
    }


def _profile_documents(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def profile_batch(texts: list[bytes]) -> dict:
        sets = list(similarity.shingle_sets(texts))
        return dict(
            zip(_FINGERPRINT_COLUMNS, _compute_fingerprints(sets))
        ) | _compute_set_stats(sets, similarity)

    schema = "print_high bigint, print_low bigint, size bigint, signature binary"
    return map_texts(docs, profile_batch, schema, carry=[row_key()])


def _compute_shingles_for_keys(
    docs: DataFrame, keys: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def compute_shingles(texts: list[bytes]) -> dict:
        sets = list(similarity.shingle_sets(texts))
        return _compute_set_stats(sets, similarity) | {
            "shingles": [shingles.tobytes() for shingles in sets]
        }

    keys = materialize(keys)
    candidates, _ = split_by_bloom_filter(docs.select(row_key(), "text"), keys, ["key"])
    matched = candidates.join(keys, "key", "semi")
    schema = "size bigint, signature binary, shingles binary"
    return map_texts(
        matched.dropDuplicates(["key"]), compute_shingles, schema, carry=["key"]
    )


def _collect_frequent_shingles(
    docs: DataFrame, similarity: JaccardSimilarity, limit: int
) -> np.ndarray:
    """Collect up to `limit` of the shingles that repeat most within partitions, rarest first."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = (
            shingles
            for _, texts in iter_text_batches(batches)
            for shingles in similarity.shingle_sets(texts)
        )
        return tally(sets, at_least=4)

    counts = docs.select(to_utf8()).mapInArrow(count_shingles, "hash bigint, n bigint")
    counts = materialize(counts.groupBy("hash").agg(F.sum("n").alias("n")))
    return collect_most_frequent(counts, limit)["hash"].to_numpy()[::-1]


def _compute_prefix_labels(
    docs: DataFrame, similarity: JaccardSimilarity, max_common_shingles: int
) -> DataFrame:
    """Return `label, print_high` rows such that any two similar sets share a label (blocking key).

    A shingle's label is the minimum fingerprint of the sets whose prefix contains it.
    Near-duplicates share many prefix shingles but few labels, so they are compared in few groups.
    """
    common_shingles = pd.Index(
        _collect_frequent_shingles(docs, similarity, max_common_shingles)
    )
    common_shingles = broadcast_with_code(docs.sparkSession, common_shingles)

    def extract_prefixes(texts: list[bytes]) -> dict:
        sets = list(similarity.shingle_sets(texts))
        sizes = np.array(list(map(len, sets)))
        shingles = np.concatenate(sets).view(np.int64)
        set_indices = segment_ids(sizes)
        frequency_rank = common_shingles.value.get_indexer(shingles) + 1
        rarest_first = np.argsort(
            set_indices * (max_common_shingles + 1) + frequency_rank, kind="stable"
        )
        prefix_indices = rarest_first[
            places(sizes) < similarity.prefix_length(sizes)[set_indices]
        ]
        return {
            "shingle": shingles[prefix_indices],
            "print_high": _compute_fingerprints(sets)[0][set_indices[prefix_indices]],
            "is_common": frequency_rank[prefix_indices] > 0,
        }

    schema = "shingle bigint, print_high bigint, is_common boolean"
    postings = materialize(map_texts(docs, extract_prefixes, schema, carry=[]))
    label = F.min("print_high")
    max_fingerprint = F.max("print_high")

    # Rare shingles need one shuffle for a window. Aggregate and join the common ones to avoid skew.
    shingle_window = Window.partitionBy("shingle")
    rare = postings.where(~F.col("is_common")).select(
        "print_high",
        label.over(shingle_window).alias("label"),
        max_fingerprint.over(shingle_window).alias("highest"),
    )
    frequent = postings.where("is_common").select("shingle", "print_high").distinct()
    bounds = frequent.groupBy("shingle").agg(
        label.alias("label"), max_fingerprint.alias("highest")
    )
    frequent = frequent.join(materialize(bounds), "shingle").drop("shingle")
    shared_postings = rare.unionByName(frequent).where("label != highest")
    return shared_postings.select("label", "print_high").distinct()
