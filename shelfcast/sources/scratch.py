"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError
from shelfcast.sources import folders

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset.

    It then gets a temporary folder, which goes when the program ends.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark_context.master.startswith("local"):
        raise ShelfcastError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfcast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    spark_context.setCheckpointDir(temp_dir)
    return spark_context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new unique path under the scratch root."""
    app_folder = f"shelfcast-{spark.sparkContext.applicationId}"
    return folders.join(
        get_scratch_root(spark), app_folder, f"{prefix}-{uuid.uuid4().hex}"
    )


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch folder, deleted when the `scratch_scope` or the application ends."""
    path = new_scratch_path(spark, prefix)
    file_system, hadoop_path = folders.resolve_filesystem(spark, path)
    file_system.mkdirs(hadoop_path)
    if scope := _SCOPE.get():
        scope.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's temporary folders on exit, so long-running jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path of a named output under `output_dir`, or a new scratch path if it is unset."""
    return (
        folders.join(output_dir, name) if output_dir else new_scratch_path(spark, name)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and read it back.

    This truncates the lineage, freezes partition-dependent values, and gives the optimizer accurate
    size statistics for later joins. The table's folder comes from `create_temp_folder`.
    """
    spark = rows.sparkSession
    if len({name.lower() for name in rows.columns}) < len(rows.columns):
        # Spark cannot write columns whose names differ only in case.
        return materialize(rename_columns_by_position(rows)).toDF(*rows.columns)
    path = create_temp_folder(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def rename_columns_by_position(rows: DataFrame) -> DataFrame:
    """Rename the columns to `_0`, `_1` and so on."""
    return rows.toDF(*[f"_{index}" for index in range(len(rows.columns))])


def fix_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `materialize`, this preserves the partitions and their order."""
    spark_context = rows.sparkSession.sparkContext
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(get_scratch_root(rows.sparkSession))
    return rows.checkpoint()


def releasing_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its intermediate scratch tables."""

    @functools.wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper
