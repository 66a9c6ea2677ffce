"""A run looks up only periods that its own rows do not reach already."""

from __future__ import annotations

import datetime as dt

import pytest

from hirelake.plans import incremental
from hirelake.runtime import fresh_location
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES, RAW_INTERVIEWS, RAW_SCHEMAS

LOADED = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
RAW = {
    RAW_CANDIDATES: {"candidate_id": 7, "full_name": "Ada", "source": "Referral"},
    RAW_APPLICATIONS: {"app_id": 1, "candidate_id": 7, "role_level": "Junior", "applied_date": dt.date(2023, 5, 1)},
    RAW_INTERVIEWS: {"interview_id": 1, "app_id": 1, "interview_date": dt.date(2024, 5, 1), "outcome": "Passed"},
}


@pytest.fixture
def lookups(spark, monkeypatch):
    """For each lookup of periods: whether it joins tables, and what it found."""
    seen, touched = [], incremental.touched

    def noted(rows, by):
        found = touched(rows, by)
        seen.append(("Join" in rows._jdf.queryExecution().analyzed().toString(), found))
        return found

    monkeypatch.setattr(incremental, "touched", noted)
    return seen


def _first_run(spark, part):
    raw = {table: spark.createDataFrame([{"loaded_at": LOADED, **row}], RAW_SCHEMAS[table]) for table, row in RAW.items()}
    warehouse = incremental.IncrementalWarehouse(spark, fresh_location(spark, "lookups"), parts=[part], period="year")
    warehouse.refresh(raw)
    return warehouse


def test_interview_fact_looks_up_other_periods_only(spark, lookups):
    assert _first_run(spark, "star").table("fact_interviews").count() == 1
    assert [found for joined, found in lookups if joined] == [[]]


def test_mart_joins_nothing_when_no_other_period_is_left(spark, lookups):
    assert _first_run(spark, "mart").table("dm_hiring_process").first().passed_interview_count == 1
    assert not [found for joined, found in lookups if joined]
