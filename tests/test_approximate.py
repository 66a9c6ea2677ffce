"""Sketch-based metrics stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from hirelake.plans import metrics
from hirelake.plans.model import fact_applications, mart_from_folder
from hirelake.plans.staging import stage_applications, stage_candidates
from hirelake.schemas import RAW_APPLICATIONS, RAW_CANDIDATES
from hirelake.sources.raw import read_raw


def test_approx_monthly_active_applications_within_five_percent(spark, smallest):
    mart = mart_from_folder(spark, smallest)
    exact = {r.active_month: r.active_applications
             for r in metrics.monthly_active_applications(mart).collect()}
    est = {r.active_month: r.active_applications_est
           for r in metrics.approx_monthly_active_applications(mart).collect()}
    assert est.keys() == exact.keys()
    for month, n in exact.items():
        assert abs(est[month] - n) <= 0.05 * n


def test_approx_distinct_candidates_by_source_within_five_percent(spark, odd):
    staged = stage_candidates(read_raw(spark, odd, RAW_CANDIDATES))
    exact = {r.source: r.n for r in
             staged.groupBy("source").agg(F.count_distinct("candidate_id").alias("n")).collect()}
    est = {r.source: r.candidates_est
           for r in metrics.approx_distinct_candidates_by_source(staged).collect()}
    assert est.keys() == exact.keys()
    for source, n in exact.items():
        assert abs(est[source] - n) <= 0.05 * n


def _rank_ok(values, got, q, accuracy):
    """Some 1-based rank r of ``got`` in ``values`` has |r - q * n| <= n / accuracy + 1."""
    values = sorted(values)
    n = len(values)
    first = sum(1 for v in values if v < got) + 1
    last = sum(1 for v in values if v <= got)
    if last < first:
        return False
    slack = n / accuracy + 1
    nearest = min(max(q * n, first), last)
    return abs(nearest - q * n) <= slack


def test_approx_decision_days_rank_error(spark, odd):
    facts = fact_applications(stage_applications(read_raw(spark, odd, RAW_APPLICATIONS)))
    closed = facts.where(F.col("decision_date").isNotNull() & F.col("days_to_decision").isNotNull()) \
        .select("role_level", "days_to_decision")
    by_role = {}
    for r in closed.collect():
        by_role.setdefault(r.role_level, []).append(r.days_to_decision)
    for r in metrics.approx_decision_days_by_role(facts).collect():
        values = by_role[r.role_level]
        assert r.closed_applications == len(values)
        assert _rank_ok(values, r.p50_days, 0.5, metrics.PERCENTILE_ACCURACY)
        assert _rank_ok(values, r.p90_days, 0.9, metrics.PERCENTILE_ACCURACY)


def test_approx_salary_quantiles_rank_error(spark, smallest):
    mart = mart_from_folder(spark, smallest)
    by_role = {}
    for r in mart.where(F.col("expected_salary").isNotNull()).collect():
        by_role.setdefault(r.role_level, []).append(r.expected_salary)
    for r in metrics.approx_expected_salary_quantiles_by_role(mart).collect():
        values = by_role[r.role_level]
        assert r.with_salary == len(values)
        assert _rank_ok(values, r.p50_salary, 0.5, metrics.PERCENTILE_ACCURACY)
        assert _rank_ok(values, r.p90_salary, 0.9, metrics.PERCENTILE_ACCURACY)
