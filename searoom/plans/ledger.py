"""Incrementally maintain each vessel pair's closest encounter from out-of-order reports.

A late-arriving report can set or clear a spike flag or create a pair, but it only affects the
flags of its vessel's adjacent pings and that vessel's encounters within minutes of them. The store
holds these tables, all partitioned by day:

``pings``
    the pings of every load with their copy count, which is negative for retractions;
``marks``
    the spikes and the *boundary pings* (each vessel's first and last ping of a day), which are the
    only state needed across days;
``hourly``
    the closest encounter per vessel pair and hour;
``encounters``
    the closest encounter per vessel pair overall.

A load appends its pings, reruns spike detection on the affected vessel-days, and recomputes pairs
only between the changed (stale) vessel-hours and nearby vessels. Unchanged day partitions are not
rewritten.
"""

import logging
from collections.abc import Collection, Iterable
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    floor,
    lag,
    lead,
    sequence,
    struct,
    xxhash64,
)

from searoom.functions.clock import (
    DAY,
    HOUR,
    time_bucket,
    expand_dates,
    collect_distinct_dates,
    utc_day,
)
from searoom.functions.geo import to_ecef
from searoom.functions.planning import broadcast_if_small, prefilter_by_keys
from searoom.operators import cleaning, legs, pairing, spikes, validation
from searoom.operators.cleaning import PING_COLUMNS, TRACK_ORDER
from searoom.operators.joins import TOLERANCE_KM
from searoom.operators.legs import FIX_COLUMNS
from searoom.operators.pairing import ENCOUNTER_VALUE_COLUMNS, VESSEL_PAIR
from searoom.operators.sequences import merge_duplicate_rows
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize, scratch_scope
from searoom.sources.store import Store

log = logging.getLogger(__name__)

_ON_BOUNDARY_SQL = "(prev_t IS NULL OR next_t IS NULL)"
_VESSEL_HOUR_KEY = ["mmsi", "hour"]


class EncounterLedger:
    """Maintains the tables listed above. With ``validated``, encounters include score and tier."""

    def __init__(
        self, store: Store, settings: Settings = DEFAULTS, validated: bool = False
    ) -> None:
        self.store = store
        self.settings = settings
        self.validated = validated
        store.working_tables |= {"marks", "hourly", "encounters"}
        self._reach_sec = settings.close_sec + (settings.window_sec if validated else 0)
        if 2 * self._reach_sec >= DAY:
            raise ValueError("an encounter and its window must be shorter than a day")

    @property
    def loaded_days(self) -> set[date]:
        return set(map(date.fromisoformat, self.store.notes.get("loaded_days", [])))

    def encounters(self) -> DataFrame:
        """Return the current closest encounter for each vessel pair."""
        return self.store.read("encounters")

    def load_days(self, raw: DataFrame, file_days: Iterable[date]) -> None:
        """Atomically merge the given daily files of ``raw``, skipping those already loaded."""
        new_days = set(file_days) - self.loaded_days
        if not new_days and "encounters" in self.store:
            log.info("nothing new to load")
            return
        new_reports = raw.filter(col("file_day").isin(sorted(new_days)))
        with self.store.transaction():
            self.add_pings(cleaning.clean_reports(new_reports, self.settings))
            self.store.notes["loaded_days"] = sorted(
                map(str, self.loaded_days | new_days)
            )

    def add_pings(
        self, pings: DataFrame, replace_days: Collection[date] = ()
    ) -> set[date]:
        """Merge clean pings, retracting stored pings whose ``file_day`` is in ``replace_days``.

        Records the ``pings_paired`` metric and returns the days on which ``encounters`` changed.
        """
        with scratch_scope(), self.store.transaction():
            self.store.pin("settings", self.settings.as_dict())
            appended = self._append(self._net_change(pings, replace_days))
            changed = appended.select("mmsi", "t").union(self._mark_spikes(appended))
            stale = changed.select("mmsi", self._hours_in_reach()).distinct()
            stale = materialize(
                stale.withColumn("day", utc_day(f"hour * {HOUR}")), "stale"
            )
            days = self._pick_closest(self._pair_again(stale))
        log.info(
            "%d pings paired, %d days changed",
            self.store.notes["pings_paired"],
            len(days),
        )
        return days

    def _net_change(
        self, pings: DataFrame, replace_days: Collection[date]
    ) -> DataFrame:
        keys = [*PING_COLUMNS, "file_day", "day"]
        changes = pings.withColumn("day", utc_day("t")).selectExpr(
            *keys, "1L AS copies"
        )
        if replace_days and "pings" in self.store:
            retracted = self.store.read("pings").filter(
                col("file_day").isin(sorted(replace_days))
            )
            changes = changes.union(retracted.selectExpr(*keys, "-copies"))
        return _sum_copies(changes, keys)

    def _append(self, pings: DataFrame) -> DataFrame:
        """Append pings to the store and read back the newly written rows."""
        n_before = len(self.store.folders("pings")) if "pings" in self.store else 0
        self.store.append("pings", pings, by="day", sort=["t"])
        return self.store.read_folders("pings", self.store.folders("pings")[n_before:])

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        return self.store.read(name) if name in self.store else like.limit(0)

    def _hours_in_reach(self) -> Column:
        first, last = (
            time_bucket(f"t {sign} {self._reach_sec}", HOUR) for sign in "-+"
        )
        return explode(sequence(first, last)).alias("hour")

    def _mark_spikes(self, appended: DataFrame) -> DataFrame:
        """Update ``marks`` and return ``mmsi`` and ``t`` of the pings whose spike flag changed."""
        affected_days = collect_distinct_dates(appended, "day")
        vessel_day_key = ["mmsi", "day"]
        affected_keys = materialize(
            appended.select(*vessel_day_key).distinct(), "senders"
        )
        pings = self.store.read("pings", affected_days)
        pings = pings.join(broadcast_if_small(affected_keys), vessel_day_key, "semi")
        sum_copies = partial(_sum_copies_sorted, keys=["day", "mmsi", "slice"])
        is_candidate = spikes.is_spike_candidate(self.settings)
        with_fixes = legs.with_adjacent_fixes(
            pings, scope=["day"], prepare=sum_copies, needed=is_candidate
        )
        recomputed = (
            spikes.with_spike_kind(with_fixes, self.settings)
            .selectExpr(*with_fixes.columns, "spike_kind IS NOT NULL AS is_spike")
            .filter(f"is_spike OR {_ON_BOUNDARY_SQL}")
        )
        stored = self._stored("marks", like=recomputed)
        old = stored.join(affected_keys, "mmsi", "semi")
        new = materialize(
            self._judged(old.join(affected_keys, vessel_day_key, "anti"), recomputed),
            "marks",
        )

        spike_keys = (
            marks.filter("is_spike").select("mmsi", "t", "day") for marks in (old, new)
        )
        changed_flags = materialize(_symmetric_difference(*spike_keys), "flipped")
        days = affected_days | collect_distinct_dates(changed_flags, "day")
        marks = stored.join(affected_keys, "mmsi", "anti").unionByName(new)
        self.store.replace("marks", marks, by="day", only=days)
        return changed_flags.drop("day")

    def _judged(self, existing: DataFrame, recomputed: DataFrame) -> DataFrame:
        """Re-evaluate spike flags, treating boundary pings of adjacent days as neighbours."""
        # A vessel has at most two boundary pings per day. Other marks are spikes that need no
        # neighbour lookup, so they can go in any partition.
        boundary_window = Window.partitionBy(
            "mmsi", expr(f"if({_ON_BOUNDARY_SQL}, NULL, t)")
        ).orderBy(*TRACK_ORDER)
        neighbour_columns = {
            f"{side}_{name}": coalesce(
                f"{side}_{name}", shift(name).over(boundary_window)
            )
            for side, shift in (("prev", lag), ("next", lead))
            for name in FIX_COLUMNS
        }
        return (
            recomputed.unionByName(existing)
            .selectExpr("*", "struct(* EXCEPT (is_spike)) AS as_stored")
            .withColumns(neighbour_columns)
            .transform(spikes.with_spike_kind, self.settings)
            .selectExpr("as_stored.*", "spike_kind IS NOT NULL AS is_spike")
        )

    def _tracks_near(self, stale: DataFrame, days: set[date]) -> DataFrame:
        """Return the tracks of stale and nearby vessels per stale ``hour``, with time margins."""
        padded_days = expand_dates(days, 1, 1)
        pings = self.store.read("pings", padded_days).select(
            "*", self._hours_in_reach()
        )
        stale = stale[_VESSEL_HOUR_KEY]
        required_keys = materialize(
            stale.unionByName(self._bystanders(pings, stale)), "due"
        )
        spike_marks = self.store.read("marks", padded_days).filter("is_spike")
        spike_marks = spike_marks.select("mmsi", "t", self._hours_in_reach()).groupBy(
            *_VESSEL_HOUR_KEY
        )
        spike_lookup = required_keys.join(
            spike_marks.agg(collect_set("t")), _VESSEL_HOUR_KEY, "left"
        )
        join_condition = "mmsi = due_mmsi AND hour = due_hour AND array_contains(spikes, t) IS NOT TRUE"
        filtered = prefilter_by_keys(
            pings, required_keys, _VESSEL_HOUR_KEY
        ).repartition(*_VESSEL_HOUR_KEY)
        filtered = filtered.join(
            spike_lookup.toDF("due_mmsi", "due_hour", "spikes"),
            expr(join_condition),
            "semi",
        )
        track_window = Window.partitionBy(*_VESSEL_HOUR_KEY).orderBy(*TRACK_ORDER)
        return (
            _sum_copies_sorted(filtered, _VESSEL_HOUR_KEY)
            .withColumns(
                {
                    "prev_t": lag("t").over(track_window),
                    "next_t": lead("t").over(track_window),
                }
            )
            .withColumns(spikes.same_second_flags())
            .select("hour", *spikes.TRACK_COLUMNS)
        )

    def _bystanders(self, pings: DataFrame, stale: DataFrame) -> DataFrame:
        """Return the ``mmsi`` and ``hour`` of non-stale vessels that were near a stale vessel.

        Hours that are new to the ledger are skipped because all of their vessels are stale.
        """
        radius_km = self.settings.close_km + TOLERANCE_KM
        position = to_ecef("lat", "lon")
        cell_km = 4 * radius_km
        close_sec = self.settings.close_sec
        bucket_sec = max(4 * self.settings.close_sec, 1)
        cell_key = ["hour", "span", *position]

        def filter_pings_by_hour(df: DataFrame) -> DataFrame:
            return pings.join(broadcast(df.select("hour").distinct()), "hour", "semi")

        stale_keys = broadcast_if_small(stale)
        other_pings = filter_pings_by_hour(stale).join(
            stale_keys, _VESSEL_HOUR_KEY, "anti"
        )
        other_cells = other_pings.withColumns(
            {axis: floor(coord / cell_km) for axis, coord in position.items()}
        )
        other_cells = other_cells.withColumn(
            "span", time_bucket("t", bucket_sec)
        ).withColumn("cube", xxhash64(*cell_key))
        other_cells = materialize(
            other_cells.select("cube", *_VESSEL_HOUR_KEY).distinct(), "placed"
        )
        stale_cells = filter_pings_by_hour(other_cells).join(
            stale_keys, _VESSEL_HOUR_KEY, "semi"
        )
        buckets = sequence(
            time_bucket(f"t - {close_sec}", bucket_sec),
            time_bucket(f"t + {close_sec}", bucket_sec),
        )
        for axis, coord in position.items():
            first, last = (
                floor((coord + offset) / cell_km) for offset in (-radius_km, radius_km)
            )
            stale_cells = stale_cells.withColumn(axis, explode(sequence(first, last)))
        stale_cells = stale_cells.withColumn("span", explode(buckets)).select(
            xxhash64(*cell_key)
        )
        return other_cells.join(stale_cells.toDF("cube").distinct(), "cube", "semi")[
            _VESSEL_HOUR_KEY
        ].distinct()

    def _pair_again(self, stale: DataFrame) -> DataFrame:
        """Update ``hourly`` and return the vessel pairs with deleted or inserted rows."""
        days = collect_distinct_dates(stale, "day")
        tracks = materialize(self._tracks_near(stale, days), "tracks")
        self.store.notes["pings_paired"] = tracks.count()
        near_pairs = pairing.find_near_pairs(tracks, self.settings, ["hour"])
        near_pairs = near_pairs.filter(time_bucket("collision_t", HOUR) == col("hour"))
        encounters = pairing.filter_eligible_encounters(
            pairing.aggregate_vessel_pairs(near_pairs, self.settings, ["hour"])
        )
        encounters = (
            _with_staleness(encounters, stale).filter("is_stale").drop("is_stale")
        )
        new = materialize(encounters.withColumn("day", utc_day("collision_t")), "found")
        if self.validated:
            validated = validation.validate(new, tracks, self.settings, ["hour"])
            new = materialize(
                validated.select(*new.columns, "validation_score", "tier"), "checked"
            )

        stored = self._stored("hourly", like=new).filter(col("day").isin(sorted(days)))
        old = _with_staleness(stored, stale)
        unchanged = old.filter("NOT is_stale").drop("is_stale")
        self.store.replace("hourly", new.unionByName(unchanged), by="day", only=days)
        return (
            old.filter("is_stale").select(*VESSEL_PAIR).union(new.select(*VESSEL_PAIR))
        )

    def _pick_closest(self, pairs: DataFrame) -> set[date]:
        pairs = materialize(pairs.distinct(), "pairs")
        key = list(VESSEL_PAIR)
        hourly = self.store.read("hourly").join(pairs, key, "semi").drop("hour")
        value_columns = dict.fromkeys(
            (*ENCOUNTER_VALUE_COLUMNS, *hourly.drop(*key).columns)
        )
        closest = hourly.groupBy(*key).agg(
            F.min(struct(*value_columns)).alias("closest")
        )
        new = materialize(closest.select(*key, "closest.*"), "closest")
        stored = self._stored("encounters", like=new)
        days = collect_distinct_dates(
            _symmetric_difference(stored.join(pairs, key, "semi"), new), "day"
        )
        encounters = new.unionByName(stored.join(pairs, key, "anti"))
        self.store.replace("encounters", encounters, by="day", only=days)
        return days


def _sum_copies(pings: DataFrame, keys: list[str]) -> DataFrame:
    return (
        pings.groupBy(*keys).agg(F.sum("copies").alias("copies")).filter("copies <> 0")
    )


def _sum_copies_sorted(pings: DataFrame, keys: list[str]) -> DataFrame:
    """Like ``_sum_copies``, but reuse the sort that the per-key track window already requires."""
    deduplicated = merge_duplicate_rows(
        pings.select(*keys, *TRACK_ORDER, "copies"), keys, TRACK_ORDER
    )
    return deduplicated.filter("copies <> 0")


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows present in exactly one input. Neither input may contain duplicates."""
    return (
        left.unionByName(right)
        .groupBy(*left.columns)
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _with_staleness(encounters: DataFrame, stale: DataFrame) -> DataFrame:
    """Add ``is_stale``, which is true if either vessel is stale in the encounter's hour."""
    flagged = encounters
    for mmsi_column in VESSEL_PAIR:
        stale_flags = stale.selectExpr(
            f"mmsi AS {mmsi_column}", "hour", f"true AS stale_{mmsi_column}"
        )
        flagged = flagged.join(stale_flags, [mmsi_column, "hour"], "left")
    return flagged.selectExpr(
        *encounters.columns, "(stale_mmsi_a OR stale_mmsi_b) IS TRUE is_stale"
    )
