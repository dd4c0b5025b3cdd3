"""End-to-end collision detection on the streaming feed."""

import re
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr

from searoom.functions.clock import select_with_timestamps
from searoom.operators.reports import TIER_COLUMNS
from searoom.operators.validation import QUALIFIES_SQL
from searoom.plans.file_sync import with_outcome
from searoom.plans.ledger import EncounterLedger
from searoom.sources.csv_files import file_day, read_csv_files
from searoom.sources.tables import create_local_df
from searoom.streaming.feed import Batch, FeedJob, timely_pings

_DELIVERY_DIR_PATTERN = re.compile(r"/delivery=([^/]+)/")


class CollisionAlerts(FeedJob):
    """Maintain the ``alerts`` table of vessel pairs whose closest encounter is a likely collision.

    After each micro-batch, the table matches a batch run over all on-time pings received so far.
    Alerts are therefore emitted immediately, updated or retracted when later pings change the
    encounter, and already final when the feed ends.
    """

    rewritten = ("alerts",)

    def merge(self, batch: Batch) -> None:
        self._update(batch.reports(), replacing=set())

    def result(self) -> DataFrame:
        return self.store.read("alerts").drop("day")

    def _update(self, reports: DataFrame, replacing: set[date]) -> None:
        ledger = EncounterLedger(self.store, self.settings, validated=True)
        affected_days = ledger.add_pings(
            timely_pings(reports, self.settings), replacing
        )
        alerts = select_with_timestamps(
            ledger.encounters().filter(QUALIFIES_SQL), *TIER_COLUMNS, "day"
        )
        self.store.replace("alerts", alerts, by="day", only=affected_days)


class DeliveryAlerts(CollisionAlerts):
    """Maintain collision alerts from daily CSV deliveries, with one active delivery per day.

    A delivery is a CSV file or a ``delivery=<name>`` directory of files. Its name contains its
    date, and names for the same date sort in delivery order. A delivery is skipped if its day
    already has an active one, unless its name contains the word "forced". The word "broken" leaves
    its day empty. For example, ``2021-12-05_2_forced.csv`` replaces ``2021-12-05_1.csv``.

    The ``journal`` table lists the files seen. The ``refused`` metadata entry records which active
    files are unreadable, and why.
    """

    rewritten = ("alerts", "journal")

    def merge(self, batch: Batch) -> None:
        dated_uris = [uri for uri in batch.uris if file_day(uri)]
        schema = (
            "uri string, file_day date, name string, forced boolean, complete boolean"
        )
        files = create_local_df(
            self.spark, list(map(_DeliveredFile.of, dated_uris)), schema
        )
        previous_uris = set()
        if "journal" in self.store:
            previous_uris = self._held_files()
            files = files.unionByName(self.store.read("journal").select(*files.columns))
        deliveries = with_outcome(files.drop("uri").distinct(), ["name"])
        outcomes = deliveries.select("file_day", "name", "outcome", "is_held")
        self.store.replace("journal", files.join(outcomes, ["file_day", "name"]))

        active_uris = self._held_files()
        changed_days = set(map(file_day, previous_uris ^ active_uris))
        uris_to_load = [uri for uri in active_uris if file_day(uri) in changed_days]
        read_result = read_csv_files(self.spark, uris_to_load, batch.feed.verbatim)
        prior_errors = self.store.notes.get("refused", {})
        self.store.notes["refused"] = (
            {
                uri: reason
                for uri, reason in prior_errors.items()
                if file_day(uri) not in changed_days
            }
            | dict.fromkeys(set(batch.uris) - set(dated_uris), "its path names no day")
            | read_result.refused
        )
        if changed_days or "alerts" not in self.store:
            self._update(read_result.reports, replacing=changed_days)

    def _held_files(self) -> set[str]:
        return {
            file.uri for file in self.store.read("journal").filter("is_held").collect()
        }


def delivery_label() -> Column:
    """Build the delivery name that ``DeliveryAlerts`` expects for a ``file_deliveries`` row."""
    # Flip the sign bit so that negative numbers sort first as hex strings.
    sort_keys = (
        expr(f"lpad(hex(bigint({key_expr}) ^ shiftleft(1L, 63)), 16, '0')")
        for key_expr in ("unix_micros(timestamp(delivered_at))", "delivery_id")
    )
    flags = (expr("if(forced, 'forced', NULL)"), expr("if(complete, NULL, 'broken')"))
    return concat_ws("_", *sort_keys, "file_day", *flags)


class _DeliveredFile(NamedTuple):
    uri: str
    file_day: date
    name: str
    forced: bool
    complete: bool

    @classmethod
    def of(cls, uri: str) -> "_DeliveredFile":
        name = [uri.rpartition("/")[2], *_DELIVERY_DIR_PATTERN.findall(uri)][-1]
        tokens = re.findall("[a-z]+", name)
        return cls(uri, file_day(uri), name, "forced" in tokens, "broken" not in tokens)
