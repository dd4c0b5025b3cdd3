"""Test data builders for synthetic vessels, reports and pings. Times are seconds after ``T0``."""

import csv
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from math import cos, radians
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from searoom.sources.tables import create_local_df

T0 = int(datetime(2021, 12, 10, tzinfo=UTC).timestamp())
# The centre of a grid cell.
LAT, LON = 55.225, 14.225
A = "219000001"
B = "219000002"
C = "219000003"
D = "219000004"

TEXT_COLUMNS = (
    "mmsi",
    "timestamp",
    "type_of_mobile",
    "latitude",
    "longitude",
    "navigational_status",
    "sog",
    "cog",
    "heading",
    "name",
    "ship_type",
    "destination",
)
REPORTS_SCHEMA = pa.schema(
    [*((name, pa.string()) for name in TEXT_COLUMNS), ("file_day", pa.date32())]
)
PINGS_SCHEMA = "mmsi string, t long, lat double, lon double, sog double, name string, ship_type string"


def timestamp_at(t: int) -> datetime:
    return datetime.fromtimestamp(T0 + t, UTC)


def date_at(t: int) -> date:
    return timestamp_at(t).date()


def offset_to_lat_lon(
    east_km: float = 0.0, north_km: float = 0.0
) -> tuple[float, float]:
    return LAT + north_km / 111.195, LON + east_km / 111.195 / cos(radians(LAT))


def make_report(
    mmsi: str, t: int, east_km: float = 0.0, north_km: float = 0.0, **overrides
) -> dict:
    """Build a raw report that passes cleaning unless ``overrides`` make it invalid."""
    lat, lon = offset_to_lat_lon(east_km, north_km)
    return {
        "mmsi": mmsi,
        "timestamp": f"{timestamp_at(t):%d/%m/%Y %H:%M:%S}",
        "latitude": f"{lat:.6f}",
        "longitude": f"{lon:.6f}",
        "sog": "10.0",
        "name": f"VESSEL {mmsi[-2:]}",
        "ship_type": "Cargo",
        "file_day": date_at(t),
    } | overrides


def make_collision_reports(
    t: int, mmsi_a: str = A, mmsi_b: str = B, miss_km: float = 0.02, **overrides
) -> list:
    """Build reports for two vessels meeting at right angles at ``t``; one then stops reporting."""
    eastbound = [
        make_report(mmsi_a, t + dt, dt / 200, 0, **overrides)
        for dt in range(-600, 601, 30)
    ]
    northbound = [
        make_report(mmsi_b, t + dt, miss_km, dt / 200, **overrides)
        for dt in range(-600, 31, 30)
    ]
    return eastbound + northbound


def create_reports_df(spark: SparkSession, reports: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(reports), REPORTS_SCHEMA))


def write_reports(path: Path, reports: Iterable[dict]) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(reports), REPORTS_SCHEMA), path)
    return path


def write_csv(
    path: Path, reports: Iterable[dict], columns: Sequence[str] = TEXT_COLUMNS
) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(reports)
    return path


def make_ping(
    mmsi: str,
    t: int,
    east_km: float = 0.0,
    north_km: float = 0.0,
    sog: float = 10.0,
    name: str | None = None,
) -> tuple:
    return mmsi, T0 + t, *offset_to_lat_lon(east_km, north_km), sog, name, None


def create_pings_df(spark: SparkSession, pings: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, list(pings), PINGS_SCHEMA)


def create_tracks_df(spark: SparkSession, pings: Iterable[tuple]) -> DataFrame:
    """Create tracks without spike detection. Expects at most one ping per vessel and second."""
    dedup_columns = ("1L AS copies", "true AS leads_second", "false AS shares_second")
    return create_pings_df(spark, pings).selectExpr("*", *dedup_columns)


def collect_sorted_rows(df: DataFrame, *expressions: str) -> list[tuple]:
    """Evaluate SQL expressions and collect the rows as sorted tuples, nulls first."""
    rows = map(tuple, df.selectExpr(*expressions).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
