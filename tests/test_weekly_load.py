"""Interview load per ISO week, checked against a brute force in Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hirelake.plans import metrics

D = dt.date

# Small interview facts built here: a week that spans New Year (ISO week 53 of
# 2020), a week with only no-shows, one application interviewed twice in a week,
# and a row without a date, which no week counts.
ROWS = [
    (1, 10, D(2020, 12, 31), "Passed"),
    (2, 10, D(2021, 1, 1), "No Show"),
    (3, 11, D(2021, 1, 3), "No Show"),
    (4, 12, D(2021, 1, 4), "Rejected"),
    (5, 13, D(2021, 1, 10), "Rejected"),
    (6, 13, D(2021, 1, 10), "Passed"),
    (7, 14, D(2024, 12, 30), "No Show"),
    (8, 15, None, "Passed"),
]


def _brute_force(rows):
    groups = defaultdict(list)
    for _, app, day, outcome in rows:
        if day is not None:
            groups[(day - dt.timedelta(days=day.weekday()), outcome)].append(app)
    weeks = defaultdict(lambda: [0, 0])
    for (week, outcome), apps in groups.items():
        weeks[week][0] += len(apps)
        weeks[week][1] += len(apps) if outcome == "No Show" else 0
    out = set()
    for (week, outcome), apps in groups.items():
        year, number, _ = week.isocalendar()
        total, no_show = weeks[week]
        out.add((week, year, number, outcome, len(apps), len(set(apps)),
                 round(no_show / total, 9)))
    return out


def test_weekly_load_matches_brute_force(spark):
    facts = spark.createDataFrame(
        ROWS, "interview_id int, app_id int, interview_date date, outcome string")
    result = metrics.interview_load_by_week(facts)
    assert result.columns == ["interview_week", "iso_year", "iso_week", "outcome",
                              "interviews", "applications", "no_show_share"]
    got = {(r[0], r[1], r[2], r[3], r[4], r[5], round(r[6], 9)) for r in result.collect()}
    assert got == _brute_force(ROWS)
    assert (D(2020, 12, 28), 2020, 53, "No Show", 2, 2, round(2 / 3, 9)) in got
    assert (D(2024, 12, 30), 2025, 1, "No Show", 1, 1, 1.0) in got
