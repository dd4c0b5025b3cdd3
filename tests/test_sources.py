from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from searoom.plans.file_sync import load_current_deliveries
from searoom.sources import scratch
from searoom.sources.store import Store
from searoom.sources.tables import create_local_df
from tests.building import collect_sorted_rows


def table(spark, *rows):
    return create_local_df(spark, rows, "part string, v int")


def test_replace_overwrites_rows_and_retains_old_files(spark, store):
    original_df = store.replace("t", table(spark, ("x", 1), ("y", 2)), by="part")
    store.replace("t", table(spark, ("x", 3)), by="part")
    assert collect_sorted_rows(Store(spark, store.root.path).read("t"), "*") == [
        ("x", 3)
    ]
    assert original_df.count() == 2
    assert len(store.superseded()) == 1


def test_working_tables_delete_old_versions_from_current_run_only(spark, store):
    store.replace("t", table(spark, ("x", 0)))
    next_run_store = Store(spark, store.root.path)
    next_run_store.working_tables.add("t")
    for value in (1, 2):
        current_df = next_run_store.replace("t", table(spark, ("x", value)))
    assert collect_sorted_rows(current_df, "v") == [(2,)]
    assert next_run_store.superseded() == store.folders("t")


def test_replace_overwrites_only_selected_partitions(spark, store):
    store.replace("t", table(spark, ("x", 1), ("y", 2), ("z", 3)), by="part")
    unchanged_dir = store.folders("t")[-1]
    updated_df = store.replace(
        "t", table(spark, ("x", 4), ("z", 5)), by="part", only=["x", "y"]
    )
    assert collect_sorted_rows(updated_df, "*") == [("x", 4), ("z", 3)]
    assert unchanged_dir in store.folders("t")
    assert collect_sorted_rows(store.read("t", only=["z"]), "*") == [("z", 3)]


def test_failed_transaction_rolls_back(spark, store):
    store.append("t", table(spark, ("x", 1)))
    with pytest.raises(InterruptedError), store.transaction():
        store.append("t", table(spark, ("y", 2)))
        store.notes["done"] = True
        raise InterruptedError
    for reader in (store, Store(spark, store.root.path)):
        assert (collect_sorted_rows(reader.read("t"), "*"), reader.notes) == (
            [("x", 1)],
            {},
        )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_scratch_tables(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "other").mkdir()
    with scratch.scratch_scope():
        (file,) = scratch.materialize(
            session.range(3).coalesce(1), "numbers"
        ).inputFiles()
        assert Path(urlparse(file).path).is_relative_to(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_rolling_table_retains_only_latest_version(spark):
    rolling_table, df, files = (
        scratch.RollingTable("numbers"),
        spark.range(3).coalesce(1),
        [],
    )
    with scratch.scratch_scope():
        for _ in range(3):
            df = rolling_table.replace(df.selectExpr("2 * id AS id"))
            files += [Path(urlparse(file).path) for file in df.inputFiles()]
        assert collect_sorted_rows(df, "id") == [(0,), (8,), (16,)]
        assert [file.exists() for file in files] == [False, False, True]
    assert not files[-1].exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_current_deliveries_are_loaded_verbatim(spark, store):
    # Synthetic deliveries: one header has a byte order mark, and one value has a carriage return.
    header = "# Timestamp,MMSI,Latitude,Longitude,Name"
    deliveries = create_local_df(
        spark,
        [(1, date(2021, 12, 1), header), (2, date(2021, 12, 2), f"\ufeff{header}")],
        "delivery_id long, file_day date, header_line string",
    ).selectExpr("*", "false AS forced", "true AS complete", "now() AS delivered_at")
    lines = deliveries.selectExpr(
        "delivery_id", "1L AS line_id", "'t,1,2,3,AB\\rCD' AS line"
    )
    result = load_current_deliveries(store, deliveries, lines)
    assert collect_sorted_rows(
        result.reports, "day(file_day)", "timestamp", "name"
    ) == [(1, "t", "AB\rCD")]
    assert list(result.refused.values()) == ["required columns missing: timestamp"]


def test_zstd_compression_applies_only_within_materialize_steps(spark):
    def get_codecs(df):
        footers = (pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles())
        return {footer.row_group(0).column(0).compression for footer in footers}

    def run_steps():
        inner_df = scratch.materialize(numbers, "inner")
        assert get_codecs(inner_df) == {"ZSTD"}
        return inner_df

    numbers = spark.range(9, numPartitions=1)
    assert get_codecs(scratch.materialize_steps(spark, run_steps, "outer")) == {"ZSTD"}
    assert get_codecs(scratch.materialize(numbers, "later")) == {"SNAPPY"}
