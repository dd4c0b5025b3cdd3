"""The main job with checkpoints, so an interrupted run resumes after its last completed stage."""

import hashlib
import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from searoom import __version__
from searoom.operators import cleaning, pairing, reports, spikes, validation
from searoom.operators.cleaning import PING_COLUMNS
from searoom.operators.pairing import VESSEL_PAIR
from searoom.settings import DEFAULTS, Settings
from searoom.sources.files import Location, to_escaped_glob, map_files
from searoom.sources.store import Store
from searoom.sources.tables import create_local_df

log = logging.getLogger(__name__)

STAGES = (
    "raw",
    "clean",
    "denoised",
    "close_pairs",
    "encounters",
    "validated",
    "qualified",
    "selected",
)


class StagedSearch:
    """A resumable search over raw Parquet or CSV reports that persists one table per stage.

    A stage is complete once it is committed with the fingerprint of the input files and settings.
    A partially written stage has no commit, and one built from other input has a different
    fingerprint.

    Tables use the format the next stage reads: times are epoch seconds, and in ``denoised``
    duplicate reports are collapsed into one row with a ``copies`` count.
    """

    def __init__(
        self, raw: DataFrame, store: Store, settings: Settings = DEFAULTS
    ) -> None:
        """``raw`` must be unfiltered, because it is fingerprinted by its input files alone."""
        self.store = store
        self.settings = settings
        self.raw = raw
        self.fingerprint = self._fingerprint()

    def run(self, until: str = STAGES[-1]) -> list[str]:
        """Run the incomplete stages up to and including ``until`` and return their names."""
        computed = []
        for stage in STAGES[: STAGES.index(until) + 1]:
            if not self.is_finished(stage):
                self._compute(stage)
                computed.append(stage)
            status = "computed" if stage in computed else "reused"
            log.info(
                "stage %s %s: %d rows", stage, status, self.store.notes[stage]["rows"]
            )
        return computed

    def is_finished(self, stage: str) -> bool:
        return self.store.notes.get(stage, {}).get("fingerprint") == self.fingerprint

    def summary(self) -> DataFrame:
        """Return the row count of each completed stage, including duplicates."""
        rows = [
            (stage_no, stage, self.store.notes[stage]["rows"])
            for stage_no, stage in enumerate(STAGES, start=1)
            if self.is_finished(stage)
        ]
        return create_local_df(
            self.store.spark, rows, "stage_no int, stage string, n_rows long"
        )

    def _compute(self, stage: str) -> None:
        with self.store.transaction():
            table = (
                self.raw
                if stage == "raw"
                else self.store.replace(stage, self._recipe(stage)())
            )
            count_expr = (
                "coalesce(sum(copies), 0)" if stage == "denoised" else "count(*)"
            )
            row_count = table.selectExpr(count_expr).first()[0]
            self.store.notes[stage] = {
                "fingerprint": self.fingerprint,
                "rows": row_count,
            }

    def _recipe(self, stage: str) -> Callable[[], DataFrame]:
        read, settings = self.store.read, self.settings
        return {
            "clean": lambda: cleaning.clean_reports(self.raw, settings).select(
                *PING_COLUMNS
            ),
            "denoised": lambda: spikes.denoise(read("clean"), settings, stored=True),
            "close_pairs": lambda: pairing.close_pairs(read("denoised"), settings),
            "encounters": lambda: pairing.filter_eligible_encounters(
                pairing.select_closest_pairs(
                    read("close_pairs"), VESSEL_PAIR, pairing.is_eligible(settings)
                )
            ),
            "validated": lambda: validation.validate(
                pairing.get_closest_encounters(read("encounters"), settings.pair_limit),
                read("denoised"),
                settings,
            ),
            "qualified": lambda: read("validated").filter(validation.QUALIFIES_SQL),
            "selected": lambda: reports.format_result_records(
                validation.select_best(read("qualified"))
            ),
        }[stage]

    def _fingerprint(self) -> str:
        digest = hashlib.sha256(
            json.dumps([__version__, self.settings.as_dict()]).encode()
        )
        spark = self.store.spark
        uris = self.raw.inputFiles()
        for path, version in map_files(spark, uris, Location.size_and_time).items():
            digest.update(f"{path} {version}\n".encode())
        # Also checksum CSV contents: transfers often preserve the modification time, and a
        # corrected file may have the same size.
        if csv_paths := [to_escaped_glob(uri) for uri in uris if uri.endswith(".csv")]:
            checksum = "sum(decimal(hash(_metadata.file_path, value)))"
            digest.update(
                str(spark.read.text(csv_paths).selectExpr(checksum).first()[0]).encode()
            )
        return digest.hexdigest()
