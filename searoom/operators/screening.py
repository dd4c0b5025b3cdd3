"""Single-pass cleaning and spike removal, with rejection counts for each step."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from searoom.operators import cleaning
from searoom.operators.cleaning import PING_COLUMNS, RULE_NAMES
from searoom.operators.copies import deduplicate_with_counts
from searoom.operators.legs import with_adjacent_fixes
from searoom.operators.spikes import TRACK_COLUMNS, same_second_flags, with_spike_kind
from searoom.settings import DEFAULTS, Settings

FUNNEL_STEPS = (*RULE_NAMES, "spike")


def screen_reports(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the tracks and exact rejection counts from a single pass over the raw reports.

    Rows with a null ``reason`` are the tracks. In the others, ``copies`` counts the reports
    rejected by that step of ``FUNNEL_STEPS``. Unlike accumulators, these counts are unaffected by
    task retries.
    """
    flagged = cleaning.with_rejection_reason(
        cleaning.parse_reports(raw), cleaning.build_rejection_rules(settings)
    )
    # Null out the values of rejected reports so they deduplicate to a single row per rule.
    masked = flagged.selectExpr(
        "reason",
        *(f"if(reason IS NULL, {name}, NULL) AS {name}" for name in PING_COLUMNS),
    )
    deduplicated = deduplicate_with_counts(masked, ["reason", *PING_COLUMNS])
    reason = expr("if(spike_kind IS NULL, reason, 'spike')")
    return (
        with_spike_kind(with_adjacent_fixes(deduplicated), settings)
        .withColumns({**same_second_flags(), "reason": reason})
        .select(*TRACK_COLUMNS, "reason")
    )


def extract_tracks(screened: DataFrame) -> DataFrame:
    """Return the track rows from the output of ``screen_reports``."""
    return screened.filter("reason IS NULL").drop("reason")


def build_rejection_funnel(screened: DataFrame) -> DataFrame:
    """Count the input, rejected and remaining reports at each step."""
    counts = screened.selectExpr(
        "coalesce(sum(copies), 0) AS received",
        *(
            f"coalesce(sum(copies) FILTER (WHERE reason = '{step}'), 0) AS {step}"
            for step in FUNNEL_STEPS
        ),
    )
    stack_args = ", ".join(
        f"{index + 1}, '{step}', {' - '.join(('received', *FUNNEL_STEPS[:index]))}, {step}"
        for index, step in enumerate(FUNNEL_STEPS)
    )
    return counts.selectExpr(
        f"stack({len(FUNNEL_STEPS)}, {stack_args}) AS (step_no, reason, rows_in, rows_removed)"
    ).selectExpr("*", "rows_in - rows_removed AS rows_left")
