"""Input table readers and the required and optional columns of raw reports."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REPORTS_TABLE = "ais_reports"
REQUIRED_COLUMNS = ("timestamp", "mmsi", "latitude", "longitude")
OPTIONAL_COLUMNS = ("sog", "type_of_mobile", "navigational_status", "name", "ship_type")


class MissingColumnsError(ValueError):
    """Raised when raw reports are missing a required column."""


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw position reports from ``data_dir``."""
    return read_table(spark, data_dir, REPORTS_TABLE)


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the delivery attempts for daily CSV files and the raw lines of those files."""
    attempts = read_table(spark, data_dir, "file_deliveries")
    return attempts, read_table(spark, data_dir, "delivery_lines")


def conform_reports(raw_df: DataFrame) -> DataFrame:
    """Validate that the required columns exist and add missing optional columns as nulls."""
    columns = raw_df.columns
    missing = [name for name in REQUIRED_COLUMNS if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"the reports lack the required column(s) {', '.join(missing)}; "
            f"they have {', '.join(columns)}"
        )
    null_columns = {
        name: lit(None).cast("string")
        for name in OPTIONAL_COLUMNS
        if name not in columns
    }
    return raw_df.withColumns(null_columns) if null_columns else raw_df


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which avoids starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
