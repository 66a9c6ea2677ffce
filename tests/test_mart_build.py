"""The hiring mart counts passes in one aggregation and shuffles no column that it can work out later."""

from __future__ import annotations

import datetime as dt

from hirelake.plans.model import dm_hiring_process_from_staged, passes_per_application

APPLICATIONS = ("app_id bigint, candidate_id bigint, role_level string, applied_date date, decision_date date, "
                "expected_salary decimal(38,9)")
INTERVIEWS = "interview_id bigint, app_id bigint, interview_date date, outcome string"
CANDIDATES = "candidate_id bigint, full_name string, source string, profile_created_date date"
DAY, LATER = dt.date(2024, 5, 1), dt.date(2024, 5, 11)


def _staged(spark):
    applications = spark.createDataFrame(
        [(1, 7, "Junior", DAY, LATER, None)] * 2 + [(1, 7, "Senior", DAY, None, None), (2, 7, "Junior", None, LATER, None),
                                                    (3, 8, "Junior", DAY, None, None)], APPLICATIONS)
    interviews = spark.createDataFrame(
        [(1, 1, DAY, "Passed"), (2, 1, LATER, "Passed"), (3, 1, LATER, "Failed"), (4, 3, DAY, "Failed"),
         (5, 9, DAY, "Passed"), (6, None, DAY, "Passed")], INTERVIEWS)
    candidates = spark.createDataFrame([(7, "Ada", "Referral", None)] * 2 + [(8, "Bo", None, None)], CANDIDATES)
    return candidates, applications, interviews


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_passes_are_counted_without_a_join(spark):
    _, applications, interviews = _staged(spark)
    passes = passes_per_application(interviews, applications)
    assert [tuple(row) for row in passes.collect()] == [(1, 6)]
    assert "Join" not in _plan(passes)


def test_mart_works_out_days_and_status_after_its_shuffles(spark):
    mart = dm_hiring_process_from_staged(*_staged(spark))
    assert sorted((row.app_id, row.role_level, row.pipeline_status, row.days_to_decision, row.passed_interview_count)
                  for row in mart.collect()) == [
        (1, "Junior", "Closed", 10, 24), (1, "Senior", "Active", None, 12), (2, "Junior", "Closed", None, 0),
        (3, "Junior", "Active", None, 0)]
    shuffled = _plan(mart).split("Join Inner", 1)[1]
    assert "days_to_decision" not in shuffled and "pipeline_status" not in shuffled
