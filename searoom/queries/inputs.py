"""Shared input DataFrames that most queries build from a data directory."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from searoom.operators import cleaning, pairing, spikes, validation
from searoom.operators.cleaning import PING_COLUMNS
from searoom.operators.tracks import resample
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize
from searoom.sources.tables import read_reports, read_table

# Attributes of an encounter's two pings that validation does not use.
PING_DETAIL_COLUMNS = (*pairing.PAIR_TEXT_COLUMNS, "t_a", "t_b")


class Inputs:
    """Input DataFrames for a single query over a data directory.

    Methods return lazy DataFrames. Properties are materialized on first access and can then be
    reused without recomputation.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self.raw = read_reports(spark, data_dir)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def typed(self) -> DataFrame:
        return cleaning.parse_reports(self.raw)

    def pings(self) -> DataFrame:
        return cleaning.clean_reports(self.raw, self.settings).selectExpr(*PING_COLUMNS)

    def denoised(self) -> DataFrame:
        return spikes.denoise(self.pings(), self.settings)

    def minutes(self) -> DataFrame:
        return resample(self.denoised(), self.settings)

    @cached_property
    def tracks(self) -> DataFrame:
        tracks = spikes.denoise(self.pings(), self.settings, source=self.typed())
        return materialize(tracks, "tracks", codec="zstd")

    @cached_property
    def encounters(self) -> DataFrame:
        return pairing.find_encounters(self.tracks, self.settings)

    def closest(self) -> DataFrame:
        return pairing.get_closest_encounters(self.encounters, self.settings.pair_limit)

    def validated(self, details: Sequence[str] = PING_DETAIL_COLUMNS) -> DataFrame:
        """Validate all encounters. Spark cannot prune unused ``details`` columns from shuffles."""
        encounters = self.encounters.drop(
            *(name for name in PING_DETAIL_COLUMNS if name not in details)
        )
        return validation.validate(encounters, self.tracks, self.settings)

    @cached_property
    def qualifying(self) -> DataFrame:
        return materialize(
            self.validated().filter(validation.QUALIFIES_SQL), "qualifying"
        )
