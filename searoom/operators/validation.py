"""Validation checks, scores and tiers that rate how closely an encounter resembles a collision."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by, when

from searoom.functions.planning import prevent_pushdown
from searoom.operators.windows import SIDES, with_features
from searoom.settings import DEFAULTS, Settings

QUALIFYING_TIERS = ("strict", "relaxed", "fallback")
QUALIFIES_SQL = "tier <> 'rejected'"


def _both_sides_sql(condition: str) -> str:
    return " AND ".join(f"({condition.replace('SIDE', side)})" for side in SIDES)


# The rules below are SQL templates over the ``with_features`` columns; placeholders are settings.
# Mean speeds are rounded to nine decimals so that summation order cannot change a check's result.
CHECKS = {
    "both_moving": _both_sides_sql(
        "SIDE_span_km >= {min_span_km} OR round(SIDE_sog, 9) >= {min_sog_knots}"
    ),
    "always_close": (
        "pre_dist_km < {formation_km} AND dist_km < {formation_km}"
        " AND post_dist_km < {formation_km}"
    ),
    "enough_track_context": _both_sides_sql(
        "SIDE_n >= {min_track_pings} AND SIDE_pre_n >= {min_pre_pings}"
        " AND SIDE_near_n >= {min_near_pings}"
    ),
    "has_approach": "approach_km >= {min_approach_km}",
    "has_divergence": "post_dist_km IS NULL OR diverge_km >= {min_diverge_km}",
    "very_close": "dist_km <= {very_close_km}",
    "plausible_relative_motion": (
        "approach_rate_knots <= {max_rate_knots} AND diverge_rate_knots <= {max_rate_knots}"
    ),
    "near_is_close": "near_dist_km <= {max_near_km}",
    "near_agrees": "near_dist_km - dist_km <= {max_near_excess_km}",
    "on_track_a": "a_to_near_km <= {max_to_near_km}",
    "on_track_b": "b_to_near_km <= {max_to_near_km}",
    "closed_in": "dist_km <= {formation_km} AND pre_dist_km >= {formation_km}",
    "both_sailed_on": _both_sides_sql(
        "SIDE_post_n >= {sail_on_pings} AND round(SIDE_post_sog, 9) >= {sail_on_knots}"
    ),
}
COMBINED_CHECKS = {
    "near_consistent": "near_is_close AND near_agrees AND on_track_a AND on_track_b",
    "post_condition": "has_divergence OR very_close OR closed_in",
    "post_impact_anomaly": "NOT ({require_anomaly} AND both_sailed_on)",
}
# Each condition that holds rejects the encounter and lowers its score by the ``<name>_cost`` setting.
REJECTION_CONDITIONS = {
    "tug_like": "is_tug_like",
    "always_close": "always_close",
    "stationary": "NOT both_moving",
    "thin_context": "NOT enough_track_context",
    "implausible": "NOT plausible_relative_motion",
    "inconsistent": "NOT near_consistent",
    "sailed_on": "NOT post_impact_anomaly",
}
SCORE_COMPONENTS = {
    "reward": (
        "{approach_reward} * least(greatest(approach_km, 0), {reward_cap_km})"
        " + {diverge_reward} * least(greatest(diverge_km, 0), {reward_cap_km})"
        " + {span_reward} * (a_span_km + b_span_km)"
    ),
    "distance_cost": (
        "{distance_penalty} * dist_km + {near_penalty} * nvl(near_dist_km, {unknown_km})"
        " + {to_near_penalty} * (nvl(a_to_near_km, {unknown_km}) + nvl(b_to_near_km, {unknown_km}))"
    ),
    "flag_cost": " + ".join(
        f"if({condition}, {{{name}_cost}}, 0)"
        for name, condition in REJECTION_CONDITIONS.items()
    ),
}
TIER_SQL = (
    f"CASE WHEN {' OR '.join(REJECTION_CONDITIONS.values())} THEN 'rejected'" + """
    WHEN pre_dist_km IS NULL THEN 'fallback'
    WHEN post_condition AND (has_approach OR very_close) THEN 'strict'
    WHEN approach_km > {relaxed_approach_km} OR dist_km <= {relaxed_dist_km}
        OR near_dist_km <= {relaxed_near_km} THEN 'relaxed'
    ELSE 'fallback'
END"""
)


def score_encounters(
    features: DataFrame,
    settings: Settings = DEFAULTS,
    override_cols: Collection[str] = (),
) -> DataFrame:
    """Add the check results, score components, ``validation_score`` and ``tier``.

    A check that evaluates to null fails. ``override_cols`` lists settings supplied per row as
    columns; a non-null value in such a column overrides ``settings``.
    """
    sql_params = {
        name: _sql_literal(value) for name, value in settings.as_dict().items()
    }
    sql_params |= {
        name: f"coalesce({name}, {sql_params[name]})" for name in override_cols
    }

    def build_columns(
        rules: Mapping[str, str], template: str = "{}"
    ) -> dict[str, Column]:
        return {
            name: expr(template.format(sql.format(**sql_params)))
            for name, sql in rules.items()
        }

    return (
        features.withColumns(build_columns(CHECKS, "({}) IS TRUE"))
        .withColumns(build_columns(COMBINED_CHECKS))
        .withColumns(build_columns(SCORE_COMPONENTS))
        .withColumn("validation_score", expr("reward - distance_cost - flag_cost"))
        .withColumn("tier", prevent_pushdown(expr(TIER_SQL.format(**sql_params))))
    )


def _sql_literal(value: object) -> str:
    return str(value) if isinstance(value, bool) else f"double('{value}')"


def validate(
    encounters: DataFrame,
    tracks: DataFrame,
    settings: Settings = DEFAULTS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add features, check results, score and tier to each encounter."""
    return score_encounters(
        with_features(encounters, tracks, settings, scope), settings
    )


def ranking_key() -> Column:
    """Return an ascending sort key that ranks the most collision-like qualifying encounter first."""
    return expr(
        f"struct(array_position(array{QUALIFYING_TIERS}, tier), -validation_score,"
        " near_dist_km, dist_km, time_diff_sec, mmsi_a, mmsi_b)"
    )


def outcomes(validated: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return counts by tier and the best encounter's columns (null if none qualifies) per scope.

    Without a scope, the result has exactly one row.
    """
    columns_sql = ", ".join(name for name in validated.columns if name not in scope)
    best = min_by(
        expr(f"struct({columns_sql})"), when(expr(QUALIFIES_SQL), ranking_key())
    )
    counts = {f"n_{tier}": f"count_if(tier = '{tier}')" for tier in QUALIFYING_TIERS}
    counts["n_validated"] = "count(*)"
    return (
        validated.groupBy(*scope)
        .agg(
            best.alias("best"),
            *(expr(f"{sql} AS {name}") for name, sql in counts.items()),
        )
        .selectExpr(*scope, *counts, "best.*")
    )


def select_best(validated: DataFrame) -> DataFrame:
    """Return the most collision-like encounter, or an empty DataFrame if none qualifies."""
    return validated.filter(QUALIFIES_SQL).orderBy(ranking_key()).limit(1)


def count_rejection_reasons(validated: DataFrame, subset: str) -> DataFrame:
    """Count encounters per tier and rejection reason, overall and for rows matching ``subset``."""
    measures = {
        "all": "true",
        **{tier: f"tier = '{tier}'" for tier in (*QUALIFYING_TIERS, "rejected")},
        **REJECTION_CONDITIONS,
    }
    structs_sql = ", ".join(
        f"struct('{name}' AS measure, count_if({condition}) AS n_pairs,"
        f" count_if(({condition}) AND ({subset})) AS n_in_subset)"
        for name, condition in measures.items()
    )
    return validated.selectExpr(f"array({structs_sql}) AS counts").selectExpr(
        "inline(counts)"
    )
