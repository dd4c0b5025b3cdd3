"""Tests for the physical plan properties that the library relies on to scale."""

import re

import pytest

from searoom.functions import planning
from searoom.operators import legs, pairing, reports, screening, validation
from searoom.queries.inputs import Inputs


@pytest.fixture(scope="module")
def inputs(session, sample_root):
    """Return inputs with AQE and automatic broadcast joins disabled to simulate large tables."""
    spark = session.newSession()
    spark.conf.set("spark.sql.adaptive.enabled", False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return Inputs(spark, sample_root / "sf0.001")


@pytest.fixture(autouse=True)
def low_broadcast_limit(monkeypatch):
    monkeypatch.setattr(planning, "MAX_BROADCAST_ROWS", 5)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_raw_reports_are_scanned_and_parsed_once_with_column_pruning(inputs, plan_of):
    for df in (
        screening.screen_reports(inputs.raw),
        legs.with_sequence_numbers(inputs.pings()),
    ):
        plan = plan_of(df)
        assert plan.count("FileScan") == plan.count("gettimestamp") == 1
        assert "destination" not in plan


def test_pairing_uses_equi_join_with_reused_exchange(inputs, plan_of):
    plan = plan_of(pairing.find_near_pairs(inputs.tracks))
    assert [
        plan.count(node) for node in ("FileScan", "ReusedExchange", "SortMergeJoin")
    ] == [1] * 3


def test_search_avoids_cross_joins_python_udfs_and_forced_broadcasts(inputs, plan_of):
    plan = plan_of(
        validation.validate(pairing.find_encounters(inputs.tracks), inputs.tracks)
    )
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|Broadcast|SinglePartition", plan
    )


def test_per_ping_sums_and_bounds_are_projected_after_window_join(inputs, plan_of):
    plan = plan_of(validation.validate(inputs.encounters, inputs.tracks))
    above_join, below_join = plan.split("SortMergeJoin")
    assert "AS sum_lat" in above_join and "AS sum_lat" not in below_join


def test_daily_shortlist_applies_group_limit_before_shuffle(inputs, plan_of):
    plan = plan_of(reports.build_daily_shortlist(inputs.validated()))
    assert re.search(r"WindowGroupLimit.*Partial", plan)


def test_broadcast_if_small_respects_row_limit(inputs, plan_of):
    spark_range = inputs.spark.range
    small_df, large_df = (planning.broadcast_if_small(spark_range(n)) for n in (5, 6))
    assert "Broadcast" in plan_of(spark_range(99).join(small_df, "id"))
    assert "Broadcast" not in plan_of(spark_range(99).join(large_df, "id"))
