"""Per-key operators, numbering, month expansion and running totals on small rows."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from hirelake.operators import (
    repeat_rows,
    explode_active_months,
    latest_per_key,
    lowest_per_key,
    number_rows,
    running_total,
    surplus_per_key,
)
from hirelake.operators import keys
from hirelake.plans.model import dm_hiring_process_from_staged

# Slots with NULL keys, NULL ids, repeated ids and a hot key.
SLOT_ROWS = (
    [(1, "a", 5), (1, "a", 3), (1, "a", 3), (1, "a", 9),
     (None, "a", 4), (None, "a", 2),
     (2, None, None), (2, None, 7), (2, None, None),
     (3, "b", 8)]
    + [(4, "hot", i % 50) for i in range(500)]
)


def _slots(spark):
    return spark.createDataFrame(SLOT_ROWS, "app_id long, outcome string, interview_id long")


def _lowest(values):
    return None if None in values else min(values)


def test_lowest_per_key_takes_null_as_lowest(spark):
    got = {(r.app_id, r.outcome): r.interview_id
           for r in lowest_per_key(_slots(spark), ["app_id", "outcome"], "interview_id").collect()}
    groups = defaultdict(list)
    for a, o, i in SLOT_ROWS:
        groups[(a, o)].append(i)
    assert got == {k: _lowest(v) for k, v in groups.items()}


def test_surplus_per_key_is_rows_less_one_copy_of_lowest(spark):
    got = Counter(tuple(r) for r in
                  surplus_per_key(_slots(spark), ["app_id", "outcome"], "interview_id").collect())
    groups = defaultdict(list)
    for a, o, i in SLOT_ROWS:
        groups[(a, o)].append(i)
    expected = Counter()
    for (a, o), ids in groups.items():
        rest = list(ids)
        rest.remove(_lowest(ids))
        expected.update((a, o, i) for i in rest)
    assert got == expected


def test_latest_per_key_settles_ties_the_same_way_every_time(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    rows = [(1, "old", t1), (1, "b", t2), (1, "a", t2), (1, None, t2),
            (2, "x", None), (2, "y", t1), (None, "z", t2)]
    df = spark.createDataFrame(rows, "id long, v string, loaded_at timestamp")
    first = sorted(tuple(r) for r in latest_per_key(df, "id", "loaded_at").collect())
    again = sorted(tuple(r) for r in latest_per_key(df.repartition(3), "id", "loaded_at").collect())
    assert first == again == [(1, "b", t2), (2, "y", t1)]


def test_number_rows_is_gap_free_and_orders_groups(spark):
    df = spark.range(0, 1000).select(
        (F.col("id") % 3).cast("int").alias("g"), F.col("id").alias("v")).repartition(7)
    numbered = number_rows(df, "n", group_col="g").collect()
    assert sorted(r.n for r in numbered) == list(range(1, 1001))
    by_group = defaultdict(list)
    for r in numbered:
        by_group[r.v % 3].append(r.n)
    assert max(by_group[0]) < min(by_group[1]) and max(by_group[1]) < min(by_group[2])


def test_explode_active_months_spans_both_ends(spark):
    rows = [(1, dt.date(2023, 11, 15), dt.date(2024, 2, 1)),
            (2, dt.date(2024, 3, 31), dt.date(2024, 3, 1)),
            (3, None, dt.date(2024, 1, 1)),
            (4, dt.date(2024, 5, 5), None)]
    df = spark.createDataFrame(rows, "id int, start date, stop date")
    got = sorted((r.id, r.active_month) for r in
                 explode_active_months(df, "start", F.col("stop"), ["id"]).collect())
    assert got == [(1, dt.date(2023, 11, 1)), (1, dt.date(2023, 12, 1)),
                   (1, dt.date(2024, 1, 1)), (1, dt.date(2024, 2, 1)),
                   (2, dt.date(2024, 3, 1))]


def test_running_total_matches_prefix_sums(spark):
    rows = [("s", m, v) for m, v in zip(range(1, 7), [3, 0, 2, 5, 1, 4])] + [(None, 1, 7), (None, 2, 1)]
    df = spark.createDataFrame(rows, "k string, m int, v long")
    got = {(r.k, r.m): r.total for r in running_total(df, ["k"], ["m"], "v", "total").collect()}
    expected, acc = {}, defaultdict(int)
    for k, m, v in sorted(rows, key=lambda r: (r[0] or "", r[1])):
        acc[k] += v
        expected[(k, m)] = acc[k]
    assert got == expected


def test_repeat_rows_beyond_one_portion(spark):
    rows = spark.createDataFrame([("a", 25), ("b", 0), ("c", None), ("d", 10), ("e", -1)], "k string, n bigint")
    got = {r.k: r["count"] for r in repeat_rows(rows, "n", at_once=10).groupBy("k").count().collect()}
    assert got == {"a": 25, "d": 10}


def test_surplus_per_key_counts_only_keys_with_several_rows(spark, monkeypatch):
    counted = []
    repeat = keys.repeat_rows
    monkeypatch.setattr(keys, "repeat_rows", lambda rows, times: counted.append(rows.count()) or repeat(rows, times))
    slots = spark.createDataFrame([(app, app) for app in range(50)] + [(7, 1), (None, 3), (None, None)],
                                  "app_id bigint, interview_id bigint")
    assert {tuple(r) for r in surplus_per_key(slots, ["app_id"], "interview_id").collect()} == {(7, 7), (None, 3)}
    assert counted == [4]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lowest_per_key_needs_no_hash_table(spark):
    plan = _plan(lowest_per_key(_slots(spark), ["app_id", "outcome"], "interview_id"))
    assert "SortAggregate" in plan and "HashAggregate" not in plan


def test_mart_deals_applications_out_once(spark):
    candidates = spark.createDataFrame([(1, "Ann", "Referral", None)], "candidate_id long, full_name string, source string, profile_created_date date")
    # Application 7 is staged twice as it is and once with another salary.
    applications = spark.createDataFrame(
        [(7, 1, "Junior", dt.date(2024, 1, 1), None, pay) for pay in (10, 10, 20)],
        "app_id long, candidate_id long, role_level string, applied_date date, decision_date date, expected_salary int")
    interviews = spark.createDataFrame([(1, 7, dt.date(2024, 2, 1), "Passed")], "interview_id long, app_id long, interview_date date, outcome string")
    mart = dm_hiring_process_from_staged(candidates, applications, interviews)
    assert "hashpartitioning(app_id" in _plan(mart)
    assert not re.search(r"hashpartitioning\(app_id#\w+, candidate_id", _plan(mart))
    assert sorted((r.expected_salary, r.pipeline_status, r.passed_interview_count) for r in mart.collect()) == [
        (10, "Active", 6), (20, "Active", 3)]
