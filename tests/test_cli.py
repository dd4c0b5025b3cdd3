import json

import pytest

from searoom import cli
from searoom.sources.store import Store
from tests.building import (
    A,
    B,
    make_collision_reports,
    collect_sorted_rows,
    write_csv,
    write_reports,
)


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that uses the test session and returns (exit code, stdout, stderr)."""
    monkeypatch.setattr(cli, "build_session", lambda local_cores: spark)

    def run_command(command, source, *options):
        return (
            cli.main([command, str(source), str(tmp_path / "out"), *options]),
            *capsys.readouterr(),
        )

    return run_command


def write_csv_dir(csv_dir, reports, columns, filename="2021-12-10.csv"):
    return write_csv(csv_dir / filename, reports, columns.split()).parent


def test_search_from_csv_prints_the_record_and_writes_a_map(run, tmp_path):
    columns = "timestamp mmsi latitude longitude sog name"
    csv_dir = write_csv_dir(tmp_path / "csv", make_collision_reports(900), columns)
    exit_code, stdout, _ = run("search", csv_dir, "--csv", "--names", "vessel 02")
    assert exit_code == 0
    assert all(text in stdout for text in (A, B, "strict", "n_pings"))
    (geojson_path,) = tmp_path.glob("out/map/*/encounter.geojson")
    assert len(json.loads(geojson_path.read_text())["features"]) == 3


def test_search_without_a_result_shows_diagnostics_and_fails(run, tmp_path):
    path = write_reports(tmp_path / "reports.parquet", make_collision_reports(0))
    exit_code, stdout, stderr = run("search", path, "--set", "max_rate_knots=1")
    assert exit_code == 1
    assert "plausible_relative_motion" in stdout and "rejects all 1 pairs" in stderr


def test_search_reports_missing_column(run, tmp_path):
    csv_dir = write_csv_dir(
        tmp_path / "csv", make_collision_reports(900), "timestamp mmsi latitude"
    )
    exit_code, _, stderr = run("search", csv_dir, "--csv")
    assert exit_code == 1 and "longitude" in stderr


def test_merge_reads_only_new_files_and_requires_date_in_filename(run, spark, tmp_path):
    columns = "timestamp mmsi latitude longitude sog"
    for vessel, filename in ((A, "2021-12-10.csv"), (B, "late-2021-12-15.csv")):
        vessel_reports = [
            report for report in make_collision_reports(900) if report["mmsi"] == vessel
        ]
        assert (
            run(
                "merge",
                write_csv_dir(tmp_path / "csv", vessel_reports, columns, filename),
                "--csv",
            )[0]
            == 0
        )
    store = Store(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("encounters"), "mmsi_a", "mmsi_b") == [(A, B)]
    assert collect_sorted_rows(store.read("pings"), "sum(copies)") == [(63,)]

    exit_code, _, stderr = run(
        "merge", write_csv_dir(tmp_path / "csv", [], columns, "more.csv"), "--csv"
    )
    assert exit_code == 1 and "file_day" in stderr


def test_sync_lists_missing_days_and_fails(run, sample_root):
    exit_code, _, stderr = run(
        "sync", sample_root / "sf0.001", "--set", "last_day=2022-01-01"
    )
    assert exit_code == 1 and "2022-01-01" in stderr


def test_query_stream_and_staged_commands(run, spark, tmp_path):
    source_dir = write_reports(
        tmp_path / "data/ais_reports.parquet/0.parquet", make_collision_reports(900)
    ).parent
    assert run("query", source_dir.parent, "--name", "source_counts")[0] == 0
    assert collect_sorted_rows(
        Store(spark, tmp_path / "out/queries").read("source_counts"), "n_rows"
    ) == [(63,)]
    assert run("stream", source_dir, "--job", "silence-alerts", "--finish")[0] == 0
    exit_code, stdout, _ = run("staged", source_dir, "--until", "clean")
    assert exit_code == 0 and "clean" in stdout and "denoised" not in stdout


def test_stream_and_staged_commands_read_csv_directories(run, spark, tmp_path):
    csv_dir = write_csv_dir(
        tmp_path / "csv",
        make_collision_reports(900),
        "mmsi sog longitude latitude timestamp",
    )
    assert run("stream", csv_dir, "--csv", "--job", "latest-positions")[0] == 0
    assert run("staged", csv_dir, "--csv", "--until", "clean")[0] == 0
    store = Store(spark, tmp_path / "out")
    assert collect_sorted_rows(store.read("vessels"), "mmsi", "n_pings") == [
        (A, 41),
        (B, 22),
    ]
    assert store.read("clean").count() == 63
