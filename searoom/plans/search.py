"""The main job: find the strongest collision-like encounter in raw reports."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from searoom.operators import maps, pairing, reports, screening, validation
from searoom.operators.screening import FUNNEL_STEPS
from searoom.operators.validation import QUALIFYING_TIERS
from searoom.settings import DEFAULTS, Settings
from searoom.sources.scratch import materialize, scratch_scope
from searoom.sources.store import Store

log = logging.getLogger(__name__)

COUNT_NAMES = (
    "read",
    *FUNNEL_STEPS,
    "pings",
    "close_pairs",
    "encounters",
    "validated",
    *QUALIFYING_TIERS,
)
# The individual checks that make up near_consistent and post_impact_anomaly.
_DETAILED_CHECKS = (
    "near_is_close",
    "near_agrees",
    "on_track_a",
    "on_track_b",
    "both_sailed_on",
)


class NoEncounterError(RuntimeError):
    """Raised when the search completes but no vessel pair qualifies."""


@dataclass(frozen=True)
class SearchOutcome:
    """The stored result record (empty if no pair qualifies) and counts keyed by ``COUNT_NAMES``."""

    result: DataFrame
    counts: dict[str, int]

    @property
    def is_doubtful(self) -> bool:
        """Whether no pair is in the strict or relaxed tier; if so, diagnostics are stored."""
        return not (self.counts["strict"] or self.counts["relaxed"])

    def require_result(self) -> DataFrame:
        """Return the result, or raise ``NoEncounterError`` for the step that left no candidates."""
        if any(self.counts[tier] for tier in QUALIFYING_TIERS):
            return self.result
        reasons = {
            "read": "the input holds no reports",
            "pings": "no report survives cleaning; check the area, the period and the sog column",
            "close_pairs": "no two vessels come close; try cell_rule=any or a larger close_km",
            "encounters": "all close pairs are ferry traffic; try exclude_passenger=off",
            "validated": "pair_limit lets no pair through to validation",
        }
        all_rejected = (
            f"validation rejects all {self.counts['validated']} pairs; see the diagnostics, or try "
            "cell_rule=any, a higher pair_limit, or a looser max_near_km and max_to_near_km"
        )
        empty_step_reasons = (
            reason for step, reason in reasons.items() if not self.counts[step]
        )
        raise NoEncounterError(next(empty_step_reasons, all_rejected))


def run_search(
    raw: DataFrame, store: Store, settings: Settings = DEFAULTS
) -> SearchOutcome:
    """Search raw reports in a single scan and write the ``result`` and ``tracks`` tables.

    The ``diagnostics`` table explains a low-confidence or empty result. Counts and settings are
    recorded in ``store.notes``.
    """
    with scratch_scope(), store.transaction():
        screened = materialize(screening.screen_reports(raw, settings), "screened")
        tracks = screening.extract_tracks(screened)
        near_pairs = pairing.find_near_pairs(tracks, settings)
        vessel_pairs = materialize(
            pairing.aggregate_vessel_pairs(near_pairs, settings), "met"
        )
        closest = pairing.get_closest_encounters(
            pairing.filter_eligible_encounters(vessel_pairs), settings.pair_limit
        )
        validated = materialize(
            validation.validate(closest, tracks, settings), "validated"
        )

        best = validation.select_best(validated)
        result = store.replace("result", reports.format_result_records(best))
        store_map_tracks(store, best, tracks, settings)
        outcome = SearchOutcome(result, _count_steps(screened, vessel_pairs, validated))
        if outcome.is_doubtful or "diagnostics" in store:
            store.replace(
                "diagnostics",
                reports.build_diagnostics(validated, also=_DETAILED_CHECKS),
            )
        store.notes |= {"counts": outcome.counts, "settings": settings.as_dict()}

    log.info(
        "rows per step: %s", ", ".join(f"{k} {n:,}" for k, n in outcome.counts.items())
    )
    if outcome.is_doubtful:
        log.warning(
            "no pair is strict or relaxed; see %s", *store.folders("diagnostics")
        )
    return outcome


def store_map_tracks(
    store: Store,
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    id_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Write both vessels' map tracks per encounter to ``tracks``, sorted by vessel and time."""
    map_tracks = maps.build_map_tracks(encounters, tracks, settings, id_columns)
    return store.replace("tracks", map_tracks, sort=[*id_columns, "mmsi", "seq"])


def _count_steps(
    screened: DataFrame, vessel_pairs: DataFrame, validated: DataFrame
) -> dict[str, int]:
    """Compute the ``COUNT_NAMES`` counts in a single job over the intermediate tables."""
    step_counts = (
        screened.selectExpr("coalesce(reason, 'pings') AS step", "copies AS n")
        .union(vessel_pairs.selectExpr("'close_pairs'", "n_pairs"))
        .union(
            pairing.filter_eligible_encounters(vessel_pairs).selectExpr(
                "'encounters'", "1"
            )
        )
        .union(validated.selectExpr("explode(array('validated', tier))", "1"))
    )
    totals = dict(step_counts.groupBy("step").sum("n").collect())
    totals["read"] = sum(totals.get(step, 0) for step in (*FUNNEL_STEPS, "pings"))
    return {step: totals.get(step, 0) for step in COUNT_NAMES}
