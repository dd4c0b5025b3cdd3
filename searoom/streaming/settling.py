"""Watermarked streaming jobs that emit results only once no on-time ping can change them.

Files arrive in date order, and an on-time ping is at most one day older than its file. All data
before the *watermark* is therefore complete. The watermark is the start of the day before the
latest ping's date or, if older files are still pending, before the oldest pending file's date.

State is kept in a table rather than in Spark's keyed state store, where two days of pings from one
high-volume vessel would be a single state entry in a single task. A table can be processed by the
same time-sliced operators as a batch job. It also lets ``finish`` flush pending results.
"""

import logging
from abc import abstractmethod
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, timestamp_seconds

from searoom.functions.clock import (
    DAY,
    time_bucket_start,
    day_start_epoch,
    select_with_timestamps,
)
from searoom.functions.geo import grid_cell
from searoom.operators import legs, spikes
from searoom.operators.blocking import find_nearby_ping_pairs
from searoom.operators.legs import FIX_COLUMNS
from searoom.operators.pairing import PAIR_KEY, VESSEL_PAIR
from searoom.operators.sequences import AggregationSpec, to_spans, sessionize
from searoom.operators.tracks import GAP_SEC
from searoom.operators.traffic import CELL_KEY
from searoom.sources.scratch import materialize, scratch_scope
from searoom.streaming.feed import Batch, FeedJob, timely_pings

log = logging.getLogger(__name__)

BEGINNING, END = -(2**60), 2**60


class WatermarkedJob(FeedJob):
    """Base job that keeps pending rows in ``state`` and appends finalized rows to ``results``.

    ``finish`` flushes pending results to ``tail``, which is valid only until more files arrive.
    Late pings, whose file arrives after their day was finalized, go to the ``overdue`` table.
    """

    rewritten = ("state", "tail")

    @abstractmethod
    def contribute(self, pings: DataFrame) -> DataFrame:
        """Convert new pings to state updates."""

    @abstractmethod
    def carry_over(self, state: DataFrame, watermark: int) -> DataFrame:
        """Return the state needed for results from ``watermark`` on, in the state update schema."""

    @abstractmethod
    def combine(self, updates: DataFrame) -> DataFrame:
        """Merge state updates into the new state."""

    @abstractmethod
    def settle(
        self, state: DataFrame, prev_watermark: int, watermark: int
    ) -> DataFrame:
        """Return the results finalized by advancing from ``prev_watermark`` to ``watermark``."""

    def final_horizon(self) -> int:
        return END

    def merge(self, batch: Batch) -> None:
        metadata = self.store.notes
        prev_watermark = metadata.get("horizon", BEGINNING)
        pings = materialize(timely_pings(batch.reports(), self.settings), "batch")
        max_event_time, late_count = pings.selectExpr(
            f"greatest(max(t), {metadata.get('newest', BEGINNING)})",
            f"count_if(t < {prev_watermark})",
        ).first()
        if late_count:
            self.store.append("overdue", pings.filter(f"t < {prev_watermark}"))
            log.warning(
                "%d pings set aside: their file came after their day was settled",
                late_count,
            )
        updates = self.contribute(pings.filter(f"t >= {prev_watermark}"))
        if "state" in self.store:
            updates = updates.unionByName(
                self.carry_over(self.store.read("state"), prev_watermark)
            )
        state = self.store.replace("state", self.combine(updates))

        pending_day = batch.oldest_waiting_day()
        day_start = min(
            max_event_time // DAY * DAY,
            day_start_epoch(pending_day) if pending_day else END,
        )
        watermark = max(prev_watermark, day_start - DAY)
        if watermark > prev_watermark or "results" not in self.store:
            self.store.append("results", self.settle(state, prev_watermark, watermark))
        late_count += metadata.get("overdue", 0)
        metadata.update(
            newest=max_event_time,
            horizon=watermark,
            overdue=late_count,
            is_finished=False,
        )

    def finish(self) -> None:
        if "state" in self.store and not self.store.notes["is_finished"]:
            state = self.store.read("state")
            prev_watermark = self.store.notes["horizon"]
            with scratch_scope(), self.store.transaction():
                self.store.replace(
                    "tail", self.settle(state, prev_watermark, self.final_horizon())
                )
                self.store.notes["is_finished"] = True

    def result(self) -> DataFrame:
        tables = (
            ("results", "tail") if self.store.notes["is_finished"] else ("results",)
        )
        return reduce(DataFrame.union, map(self.store.read, tables))


class CellTraffic(WatermarkedJob):
    """Aggregate pings, vessels and mean speed per grid cell in sliding windows with 50% overlap."""

    STEP_SEC = 600
    SPAN_SEC = 2 * STEP_SEC

    def contribute(self, pings: DataFrame) -> DataFrame:
        cell = grid_cell("lat", "lon", self.settings.grid_deg)
        bucketed = pings.withColumns(
            {"slot": time_bucket_start("t", self.STEP_SEC), **cell}
        )
        return bucketed.selectExpr(
            "slot", *CELL_KEY, "mmsi", "1 AS n_pings", "sog AS sum_sog"
        )

    def carry_over(self, state: DataFrame, watermark: int) -> DataFrame:
        return state.filter(f"slot > {watermark - self.SPAN_SEC}")

    def combine(self, updates: DataFrame) -> DataFrame:
        return updates.groupBy("slot", *CELL_KEY, "mmsi").agg(
            F.sum("n_pings").alias("n_pings"), F.sum("sum_sog").alias("sum_sog")
        )

    def settle(
        self, state: DataFrame, prev_watermark: int, watermark: int
    ) -> DataFrame:
        return (
            state.selectExpr(
                "*", f"explode(array(slot - {self.STEP_SEC}, slot)) AS span"
            )
            .filter(
                f"span + {self.SPAN_SEC} > {prev_watermark} AND span + {self.SPAN_SEC} <= {watermark}"
            )
            .groupBy(timestamp_seconds("span").alias("span_start"), *CELL_KEY)
            .agg(
                expr("sum(n_pings) AS n_pings"),
                expr("count(DISTINCT mmsi) AS n_vessels"),
                expr("sum(sum_sog) / sum(n_pings) AS mean_sog"),
            )
        )


class GpsSpikes(WatermarkedJob):
    """Detect position spikes. A ping is finalized once the watermark passes its successor."""

    def contribute(self, pings: DataFrame) -> DataFrame:
        return pings.selectExpr("mmsi", *FIX_COLUMNS, "1 AS copies")

    def carry_over(self, state: DataFrame, watermark: int) -> DataFrame:
        pending = state.filter(f"next_t IS NULL OR next_t >= {watermark}")
        predecessors = pending.filter(
            f"t < {watermark} AND prev_t IS NOT NULL"
        ).selectExpr(
            "mmsi", *(f"prev_{name} AS {name}" for name in FIX_COLUMNS), "1 AS copies"
        )
        return pending.select("mmsi", *FIX_COLUMNS, "copies").unionByName(predecessors)

    def combine(self, updates: DataFrame) -> DataFrame:
        fixes = updates.groupBy("mmsi", *FIX_COLUMNS).agg(
            F.sum("copies").alias("copies")
        )
        return legs.with_adjacent_fixes(fixes, order=FIX_COLUMNS)

    def settle(
        self, state: DataFrame, prev_watermark: int, watermark: int
    ) -> DataFrame:
        finalized = state.filter(
            f"coalesce(next_t, {END - 1}) BETWEEN {prev_watermark} AND {watermark - 1}"
        )
        spike_fixes = spikes.with_spike_kind(finalized, self.settings).filter(
            "spike_kind IS NOT NULL"
        )
        return select_with_timestamps(
            spike_fixes, "mmsi", "ts", "lat", "lon", "spike_kind"
        )


class ClosePairs(WatermarkedJob):
    """Pair nearby pings of two vessels. A pair is final once the watermark passes both pings."""

    def contribute(self, pings: DataFrame) -> DataFrame:
        return pings.select("mmsi", *FIX_COLUMNS)

    def carry_over(self, state: DataFrame, watermark: int) -> DataFrame:
        return state.filter(f"t >= {watermark - self.settings.close_sec}")

    def combine(self, updates: DataFrame) -> DataFrame:
        return updates.distinct()

    def settle(
        self, state: DataFrame, prev_watermark: int, watermark: int
    ) -> DataFrame:
        finalized = self.carry_over(state, prev_watermark).filter(f"t < {watermark}")
        pairs = (
            find_nearby_ping_pairs(
                finalized, self.settings.close_km, self.settings.close_sec
            )
            .filter(f"greatest(t_a, t_b) >= {prev_watermark}")
            .groupBy(*PAIR_KEY, "time_diff_sec")
            .agg(F.min("dist_km").alias("dist_km"))
        )
        return select_with_timestamps(
            pairs, *VESSEL_PAIR, "ts_a", "ts_b", "time_diff_sec", "dist_km"
        )


class SilenceAlerts(WatermarkedJob):
    """Detect vessels that stop reporting while moving. The state has one row per open session."""

    def contribute(self, pings: DataFrame) -> DataFrame:
        return to_spans(pings).selectExpr(
            "mmsi",
            "start_t",
            "end_t",
            "1 AS n_pings",
            "struct(t, lat, lon, sog) AS latest",
        )

    def carry_over(self, state: DataFrame, watermark: int) -> DataFrame:
        return state.filter(f"end_t + {GAP_SEC} >= {watermark}")

    def combine(self, updates: DataFrame) -> DataFrame:
        agg_spec = AggregationSpec(["n_pings"], greatest=["latest"])
        return sessionize(updates, ["mmsi"], GAP_SEC, agg_spec).drop("session_no")

    def final_horizon(self) -> int:
        """Return the latest event time, so that the end of the feed does not trigger alerts."""
        return self.store.notes["newest"]

    def settle(
        self, state: DataFrame, prev_watermark: int, watermark: int
    ) -> DataFrame:
        return (
            state.filter(
                f"end_t + {GAP_SEC} BETWEEN {prev_watermark} AND {watermark - 1}"
            )
            .filter(col("latest.sog") >= self.settings.sail_on_knots)
            .selectExpr(
                "mmsi",
                "timestamp_seconds(end_t) AS last_ts",
                "timestamp_seconds(start_t) AS heard_since",
                "latest.lat",
                "latest.lon",
                "latest.sog",
                "n_pings",
            )
        )
