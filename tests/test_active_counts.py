"""Open applications are counted once a month, without a row for each application and month."""

from __future__ import annotations

import datetime as dt

from hirelake.plans import metrics


def _mart(spark, rows):
    return spark.createDataFrame(
        [(app, "Junior", dt.date(*start), end and dt.date(*end)) for app, start, end in rows],
        "app_id bigint, role_level string, applied_date date, decision_date date")


def _by_month(counts):
    return {r.active_month.isoformat()[:7]: r.active_applications for r in counts.collect()}


def test_periods_of_one_application_count_once_a_month(spark):
    mart = _mart(spark, [
        (1, (2024, 1, 31), (2024, 6, 1)), (1, (2024, 2, 1), (2024, 3, 1)), (1, (2024, 3, 5), (2024, 7, 1)),
        (1, (2024, 10, 1), None), (1, (2024, 9, 9), (2024, 1, 1)), (2, (2024, 6, 30), (2024, 6, 30)),
    ])
    want = {f"2024-{month:02d}": 1 for month in (1, 2, 3, 4, 5, 6, 7, 10, 11)} | {"2024-06": 2}
    assert _by_month(metrics.monthly_active_applications(mart, "2024-11-15")) == want
    assert _by_month(metrics.active_applications_by_role(mart, "2024-11-15")) == want


def test_only_counts_are_spread_over_months(spark, monkeypatch):
    spread = []
    explode = metrics.explode_active_months
    monkeypatch.setattr(metrics, "explode_active_months",
                        lambda rows, *args: spread.append(rows.count()) or explode(rows, *args))
    mart = _mart(spark, [(app, (2024, 1, 1 + app % 20), (2024, 3, 1)) for app in range(50)])
    assert _by_month(metrics.active_applications_by_role(mart)) == {"2024-01": 50, "2024-02": 50, "2024-03": 50}
    assert spread == [1]
