from datetime import date

import pytest

from searoom import DEFAULTS, Settings
from searoom.functions.clock import split_into_batches


def test_assignments_are_cast_to_setting_type():
    assignments = [
        "close_km=1",
        "pair_limit=7",
        "time_shift=off",
        "last_day=2022-02-01",
        "cell_rule=any",
    ]
    assert DEFAULTS.with_assignments(assignments) == Settings(
        close_km=1.0,
        pair_limit=7,
        time_shift=False,
        last_day=date(2022, 2, 1),
        cell_rule="any",
    )


@pytest.mark.parametrize(
    "text",
    [
        "speed=1",
        "time_shift=maybe",
        "pair_limit=many",
        "cell_rule=near",
        "close_km=0",
        "close_sec=-1",
        "close_sec=2000",
        "last_day=2020-01-01",
        "jump_knots=inf",
    ],
)
def test_invalid_assignments_are_rejected(text):
    with pytest.raises(ValueError):
        DEFAULTS.with_assignments([text])


def test_period_includes_the_whole_last_day():
    assert DEFAULTS.period == (1638316800, 1640995199)


@pytest.mark.parametrize(
    ("n_days", "loads"), [(0, [[]]), (2, [[0], [1]]), (7, [[0, 1], [2, 3], [4, 5, 6]])]
)
def test_batches_cover_all_days_in_order(n_days, loads):
    assert split_into_batches(set(range(n_days)), 3) == loads
