"""Schemas and readers for the retail chain's input tables, stored as `<name>.parquet`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import nan_to_null
from shelfcast.sources import folders


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column, so that missing values are always null."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in double_columns})


@dataclass(frozen=True)
class Table:
    """An input table with its declared schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return missing_as_null(
            spark.read.schema(self.schema).parquet(self.path(data_dir))
        )

    def read_all_columns(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Like `read`, but include columns that are not in the declared schema."""
        return missing_as_null(spark.read.parquet(self.path(data_dir)))

    def path(self, data_dir: str) -> str:
        return folders.join(data_dir, f"{self.name}.parquet")

    def stream(
        self, spark: SparkSession, landing_dir: str, files_per_batch: int = 10_000
    ) -> DataFrame:
        """Read the Parquet files arriving in `landing_dir` as a stream."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        return missing_as_null(reader.parquet(landing_dir))


HISTORY = Table(
    "sales_history",
    "row_seq bigint, date date, store bigint, item bigint, sales double",
)
REQUESTS = Table(
    "forecast_requests",
    "row_seq bigint, id bigint, date date, store bigint, item bigint",
)
TEMPLATE = Table("submission_template", "row_seq bigint, id bigint, label double")
REPORTS = Table(
    "sales_reports",
    "report_id bigint, reported_at timestamp, date date, store bigint, item bigint, sales double",
)
STOCK_COUNTS = Table(
    "stock_counts",
    "count_id bigint, date date, store bigint, item bigint, on_hand double",
)
ITEM_POLICIES = Table(
    "item_policies",
    "item bigint, service_level double, lead_time_days int, holding_rate double,"
    " stockout_rate double",
)
UPLOADS = Table(
    "csv_uploads", "upload_id bigint, kind string, file_name string, content string"
)
