"""Train a forest into a model directory, resume interrupted training, and load the result.

Each training run writes a manifest and batches of trees to a numbered subdirectory. The current
model is the latest run with all batches complete, so a new run replaces it only after finishing.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.errors import ModelError
from shelfcast.forest.blocks import pack_blocks, choose_num_partitions, profile_rows
from shelfcast.forest.growth import ResourceBudget, grow_trees
from shelfcast.forest.splits import LEAF
from shelfcast.session import run_pipelined
from shelfcast.settings import ForestSettings
from shelfcast.sources import folders
from shelfcast.sources.scratch import create_temp_folder
from shelfcast.sources.stored import write_once

log = logging.getLogger(__name__)

NODE_SCHEMA = (
    "tree int, node int, feature string, threshold double, n_rows bigint, value double"
)

_MANIFEST_FILE = "manifest.json"


@dataclass(frozen=True)
class Forest:
    """A fitted forest, represented as a DataFrame of nodes.

    The root is node 1. A row goes from node n to 2n if its `feature` is at most `threshold`, else
    to 2n + 1; both are null on leaves. `n_rows` and `value` are the count and the mean target of
    the training rows that reach the node.
    """

    nodes: DataFrame
    features: tuple[str, ...]
    settings: ForestSettings


@dataclass(frozen=True)
class TrainingRun:
    """The output directory of one training run, which may be incomplete."""

    spark: SparkSession
    path: str
    manifest: dict

    @property
    def batches(self) -> dict[str, range]:
        """Map each batch path, written or not, to its range of tree IDs."""
        n_trees = self.manifest["settings"]["n_trees"]
        batch_size = self.manifest["batch_trees"]
        return {
            folders.numbered_path(self.path, "trees", start): range(
                start, min(start + batch_size, n_trees)
            )
            for start in range(0, n_trees, batch_size)
        }

    def missing_batches(self) -> list[str]:
        """Return the paths of batches that are missing or partially written."""
        return [
            path for path in self.batches if not folders.is_complete(self.spark, path)
        ]

    def stored_trees(self) -> list[int]:
        missing = self.missing_batches()
        return [
            t
            for path, tree_ids in self.batches.items()
            if path not in missing
            for t in tree_ids
        ]

    def forest(self) -> Forest:
        if self.missing_batches():
            raise ModelError(f"the fit in {self.path} is incomplete; resume it first")
        return Forest(
            nodes=self.spark.read.schema(NODE_SCHEMA).parquet(*self.batches),
            features=tuple(self.manifest["features"]),
            settings=ForestSettings(**self.manifest["settings"]),
        )


def fit_extra_trees(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    model_dir: str | None = None,
    *,
    target: str = "sales",
    budget: ResourceBudget = ResourceBudget(),
    resume: bool = False,
) -> Forest:
    """Fit and save a forest on all rows of `train`. Every column except `target` is a feature."""
    return fit_tree_batches(
        train, settings, model_dir, target=target, budget=budget, resume=resume
    ).forest()


def fit_tree_batches(
    train: DataFrame,
    settings: ForestSettings = ForestSettings(),
    model_dir: str | None = None,
    *,
    target: str = "sales",
    budget: ResourceBudget = ResourceBudget(),
    resume: bool = False,
    max_batches: int | None = None,
) -> TrainingRun:
    """Train and save a run's missing tree batches, up to `max_batches` if given.

    With `resume`, continue the latest run in `model_dir`, which must have been started with the
    same settings, features and training rows.
    """
    spark = train.sparkSession
    model_dir = model_dir or create_temp_folder(spark, "model")
    features = [name for name in train.columns if name != target]
    numeric_df = train.select(
        [F.col(name).cast("double") for name in [*features, target]]
    )
    profile = profile_rows(numeric_df)
    identity = {
        "settings": asdict(settings),
        "features": features,
        "training_rows": {"count": profile.n_rows, "checksum": profile.checksum},
    }
    run = _find_resumable_run(spark, model_dir, identity) if resume else None
    if run is None:
        n_partitions = choose_num_partitions(spark, profile.n_rows)
        trees_per_batch = budget.trees_at_once(profile.n_rows, n_partitions, settings)
        run = _start_training_run(
            spark, model_dir, {**identity, "batch_trees": trees_per_batch}
        )

    blocks = pack_blocks(numeric_df, profile, budget.coded_values)

    def train_and_write_batch(path: str) -> None:
        tree_ids = run.batches[path]
        write_once(
            _attach_feature_names(
                grow_trees(blocks, tree_ids, settings, budget), features
            ),
            path,
        )
        log.info("stored trees %d to %d in %s", tree_ids[0], tree_ids[-1], path)

    blocks.packed.persist()
    try:
        run_pipelined(spark, train_and_write_batch, run.missing_batches()[:max_batches])
    finally:
        blocks.packed.unpersist()
        blocks.distinct.destroy()
    return run


def load_forest(
    spark: SparkSession, model_dir: str, features: Sequence[str] | None = None
) -> Forest:
    """Load the latest complete model. If `features` is given, it must match the model's."""
    runs = _list_training_runs(spark, model_dir)
    run = next((run for run in runs if not run.missing_batches()), None)
    if run is None:
        raise ModelError(
            f"{model_dir} holds {'only an incomplete' if runs else 'no'} model"
        )
    if run is not runs[0]:
        log.warning("%s is incomplete; using %s", runs[0].path, run.path)
    if features is not None and list(features) != run.manifest["features"]:
        raise ModelError(
            f"the model has features {run.manifest['features']}, not {list(features)}"
        )
    return run.forest()


def _list_training_runs(spark: SparkSession, model_dir: str) -> list[TrainingRun]:
    """Return the training runs that have a manifest, newest first."""
    manifests = folders.iter_subfolder_metadata(spark, model_dir, "fit", _MANIFEST_FILE)
    return [TrainingRun(spark, path, manifest) for path, manifest in manifests]


def _start_training_run(
    spark: SparkSession, model_dir: str, manifest: dict
) -> TrainingRun:
    path = folders.next_numbered_path(spark, model_dir, "fit")
    folders.write_text(
        spark, folders.join(path, _MANIFEST_FILE), json.dumps(manifest, indent=2)
    )
    return TrainingRun(spark, path, manifest)


def _find_resumable_run(
    spark: SparkSession, model_dir: str, identity: dict
) -> TrainingRun | None:
    run = next(iter(_list_training_runs(spark, model_dir)), None)
    if run is not None:
        changed_keys = [
            name for name, value in identity.items() if run.manifest[name] != value
        ]
        if changed_keys:
            raise ModelError(
                f"cannot resume {run.path}: it has other {' and '.join(changed_keys)}"
            )
    return run


def _attach_feature_names(nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    is_split = F.col("feature") != LEAF
    return nodes.withColumns(
        {
            "feature": F.when(is_split, F.lit(list(features))[F.col("feature")]),
            "threshold": F.when(is_split, F.col("threshold")),
        }
    )
