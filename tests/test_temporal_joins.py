"""Compare temporal joins with a nested-loop reference on a long, inconsistent composite-key history."""

from __future__ import annotations

import random
from datetime import date, timedelta

import pytest

from dimkeeper import OPEN_END, Dimension
from dimkeeper.operators.temporal_joins import period_join, point_in_time_join
from tests.helpers import bag

SITE_DIM = Dimension(["k1", "k2"], ["a"])
HISTORY_SCHEMA = "k1 string, k2 int, start_date date, end_date date, a int"
KEYS = [("hot", 1)] * 6 + [("hot", 2), ("hot", None), (None, 1), ("other", 1)]


def day(number: int) -> date:
    return date(2020, 1, 1) + timedelta(days=number)


@pytest.fixture(scope="module")
def versions() -> list[tuple]:
    rng = random.Random(1)
    random_versions = [
        (
            *rng.choice(KEYS),
            day(start),
            day(start + rng.choice([-1, 0, 1, 5, 60])),
            rng.randint(0, 1),
        )
        for start in rng.choices(range(400), k=300)
    ]
    nested_versions = [
        ("hot", 1, day(500 - offset), day(500 + 2 * offset), offset)
        for offset in range(40)
    ]
    return [
        *random_versions,
        *random_versions[:30],
        *nested_versions,
        ("hot", 2, day(200), OPEN_END, 0),
    ]


def test_point_in_time_join_matches_latest_version_valid_on_fact_date(frame, versions):
    facts = [
        (*key, fact_date)
        for key in KEYS[4:]
        for fact_date in [None, *map(day, range(-2, 600))]
    ]

    def find_expected_version(*fact) -> tuple | None:
        candidates = [
            version[2:]
            for version in versions
            if version[:2] == fact[:2] and None not in fact
        ]
        return max(
            (version for version in candidates if version[0] <= fact[2] <= version[1]),
            default=None,
        )

    joined_df = point_in_time_join(
        frame("x string, y int, on date", *facts),
        frame(HISTORY_SCHEMA, *versions),
        SITE_DIM,
        ["x", "y"],
        "on",
    )
    assert bag(joined_df) == bag(
        [(*fact, find_expected_version(*fact)) for fact in facts]
    )


def test_period_join_matches_each_overlapping_version_once(frame, versions, scratch):
    rng = random.Random(2)
    periods = [
        (
            *rng.choice(KEYS),
            day(start),
            rng.choice([None, *[day(start + offset) for offset in (-1, 0, 3, 90)]]),
        )
        for start in rng.choices(range(-5, 600), k=150)
    ]
    expected = [
        (*period, version[2:], overlap_start, overlap_end)
        for period in periods
        for version in set(versions)
        if period[:2] == version[:2] and None not in period[:2]
        for overlap_start, overlap_end in [
            (max(period[2], version[2]), min(period[3] or OPEN_END, version[3]))
        ]
        if overlap_start <= overlap_end
    ]
    periods_df = frame(
        "x string, y int, first date, last date", *periods, ("hot", 1, None, None)
    )
    joined_df = period_join(
        periods_df,
        frame(HISTORY_SCHEMA, *versions),
        SITE_DIM,
        ["x", "y"],
        "first",
        "last",
        scratch,
    )
    assert bag(joined_df) == bag(expected)
