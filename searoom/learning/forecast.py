"""Forecast vessel positions ten minutes ahead from a weighted sum of recent velocities.

Northward and eastward motion share the same fitted weights, so the forecast is independent of
heading. Samples with a large dead-reckoning error, such as turns and position jumps, are
down-weighted so that the fit targets the typical error rather than outliers.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, percentile_approx

from searoom.functions.clock import MINUTE, day_start_epoch, select_with_timestamps
from searoom.functions.geo import KM_PER_DEGREE, distance_km
from searoom.learning import common
from searoom.operators.sequences import with_local_windows
from searoom.sources.scratch import materialize
from searoom.sources.store import Store
from searoom.sources.tables import create_local_df

log = logging.getLogger(__name__)

HORIZON_MINUTES = 10
# Velocity is averaged over each lookback window, falling back to the longest available shorter one.
LOOKBACK_MINUTES = (1, 3, 8)
DEAD_RECKONING_WEIGHTS = (1.0, 0.0, 0.0)

_NOISE_KM = 0.05
_KM_PER_UNIT = {
    "lat": f"{KM_PER_DEGREE}D",
    "lon": f"{KM_PER_DEGREE}D * cos(radians(lat))",
}


def build_forecast_samples(resampled_df: DataFrame) -> DataFrame:
    """Build ``*_moves`` features and ``true_*`` targets for rows with past and future positions.

    Each move is the displacement in degrees from extrapolating a lookback velocity to the horizon.
    """

    def build_position_sql(offset_minutes: int) -> str:
        frame_bound = f"{abs(offset_minutes) * MINUTE} {'FOLLOWING' if offset_minutes > 0 else 'PRECEDING'}"
        return f"first(struct(lat, lon)) OVER ({{track}} RANGE BETWEEN {frame_bound} AND {frame_bound})"

    window_exprs = {
        f"ago_{lookback}": build_position_sql(-lookback)
        for lookback in LOOKBACK_MINUTES
    }
    window_exprs["truth"] = build_position_sql(HORIZON_MINUTES)
    columns = []
    for axis in _KM_PER_UNIT:
        displacements = [
            f"({axis} - ago_{n}.{axis}) * {HORIZON_MINUTES} / {n}"
            for n in LOOKBACK_MINUTES
        ]
        coalesced = (
            f"coalesce({', '.join(displacements[n::-1])})"
            for n in range(len(displacements))
        )
        columns += [
            f"truth.{axis} AS true_{axis}",
            f"array({', '.join(coalesced)}) AS {axis}_moves",
        ]
    before_sec = max(LOOKBACK_MINUTES) * MINUTE
    after_sec = HORIZON_MINUTES * MINUTE
    return (
        with_local_windows(resampled_df, before_sec, after_sec, window_exprs)
        .filter("ago_1 IS NOT NULL AND truth IS NOT NULL")
        .selectExpr("mmsi", "t", "lat", "lon", *columns)
    )


def predict(samples_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Add ``predicted_lat``, ``predicted_lon`` and ``error_km`` using the given weights."""
    prediction_cols = {
        f"predicted_{axis}": expr(
            " + ".join(
                [axis, *(f"{w}D * {axis}_moves[{n}]" for n, w in enumerate(weights))]
            )
        )
        for axis in _KM_PER_UNIT
    }
    error_km = distance_km(*prediction_cols, "true_lat", "true_lon")
    return samples_df.withColumns(prediction_cols).withColumn("error_km", error_km)


def fit(train_df: DataFrame) -> list[float]:
    """Fit velocity weights by weighted least squares, using dead reckoning for empty input."""
    if train_df.isEmpty():
        return list(DEAD_RECKONING_WEIGHTS)
    stack_args = ", ".join(
        f"transform({axis}_moves, move -> move * {km_per_degree}), (true_{axis} - {axis}) * {km_per_degree}"
        for axis, km_per_degree in _KM_PER_UNIT.items()
    )
    weighted_df = predict(train_df, DEAD_RECKONING_WEIGHTS).selectExpr(
        f"1 / (1 + pow(error_km / {_NOISE_KM}D, 2)) AS weight",
        f"stack(2, {stack_args}) AS (features, label)",
    )
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal", regParam=1e-6
    )
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
    return model.coefficients.toArray().tolist()


def load_weights(store: Store) -> list[float]:
    """Load previously fitted weights for use with ``predict``."""
    return [row.weight for row in sorted(store.read("model").collect())]


def train_and_forecast(
    resampled_df: DataFrame, store: Store, first_test_day: date = common.FIRST_TEST_DAY
) -> DataFrame:
    """Train on samples that end before ``first_test_day`` and forecast those from that day on.

    The weights are saved to the ``model`` table, and the median errors to ``store.notes``.
    """
    cutoff = day_start_epoch(first_test_day)
    samples_df = materialize(build_forecast_samples(resampled_df), "cases")
    weights = fit(samples_df.filter(f"t < {cutoff - HORIZON_MINUTES * MINUTE}"))
    predictions_df = predict(samples_df.filter(f"t >= {cutoff}"), weights)
    metrics = predictions_df.agg(
        percentile_approx("error_km", 0.5).alias("median_error_km"),
        percentile_approx(distance_km("lat", "lon", "true_lat", "true_lon"), 0.5).alias(
            "median_stay_error_km"
        ),
    ).first()
    with store.transaction():
        weight_rows = list(zip(LOOKBACK_MINUTES, weights, strict=True))
        store.replace(
            "model",
            create_local_df(store.spark, weight_rows, "lookback int, weight double"),
        )
        store.notes |= metrics.asDict()
    log.info("median error %s km, against %s km for staying in place", *metrics)
    return select_with_timestamps(
        predictions_df.withColumnRenamed("t", "minute_t"),
        "mmsi",
        "minute_ts",
        "true_lat",
        "true_lon",
        "predicted_lat",
        "predicted_lon",
        "error_km",
    )
