"""Staging, checks, star schema, mart and metrics against loops over all raw rows.

Each expected result is worked out row by row in plain Python, with loops where the
jobs join and aggregate, and compared as a multiset.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from hirelake.plans import metrics, model, quality, staging, warehouse
from hirelake.schemas import RAW_SCHEMAS, RAW_TABLES, VALID_OUTCOMES, VALID_ROLES, WHITESPACE
from hirelake.sources.raw import read_raw

ORDER = {role: place for place, role in enumerate(VALID_ROLES, 1)}


def trim(text):
    return None if text is None else text.strip(WHITESPACE)


def days(later, earlier):
    return None if later is None or earlier is None else (later - earlier).days


def month(day):
    return None if day is None else day.replace(day=1)


def months(first, last):
    day = month(first)
    while day <= month(last):
        yield day
        day = (day + dt.timedelta(32)).replace(day=1)


def grouped(rows, key):
    found = defaultdict(list)
    for row in rows:
        found[key(row)].append(row)
    return found.items()


def rate(part, whole):
    return len(part) / len(whole)


def interviews_staged(rows):
    """The kept rows, and those dropped as repeats of their slot."""
    kept, dropped = [], []
    for slot, same in grouped([r for r in rows if r.outcome in VALID_OUTCOMES],
                              lambda r: (r.app_id, r.interview_date, r.outcome)):
        same.sort(key=lambda r: (r.interview_id is not None, r.interview_id or 0, r.loaded_at))
        kept.append((same[0].interview_id, *slot))
        dropped += same[1:]
    return kept, dropped


def expected(raw):
    candidates, applications, interviews = (raw[name] for name in RAW_TABLES)
    cands = [(r.candidate_id, trim(r.full_name), trim(r.source), r.profile_created_date)
             for r in candidates if r.candidate_id is not None and r.full_name is not None]
    apps = [r[:6] for r in applications
            if r.app_id is not None and r.candidate_id is not None and r.role_level in VALID_ROLES]
    kept, repeats = interviews_staged(interviews)
    facts = [(*a, days(a[4], a[3]), "Active" if a[4] is None else "Closed") for a in apps]
    apps_of, cands_of = dict(grouped(apps, lambda a: a[0])), dict(grouped(cands, lambda c: c[0]))
    raw_apps_of = dict(grouped(applications, lambda a: a.app_id))
    held = [(i, a) for i in kept for a in apps_of.get(i[1], ())]
    passes = Counter(i[1] for i, _ in held if i[3] == "Passed")
    pairs = Counter()
    for a in facts:
        for c in cands_of.get(a[1], ()):
            pairs[a[0], a[1], c[1], c[2], a[2], a[3], a[4], a[7], a[6], a[5]] += passes[a[0]]
    mart = [(*row, passed) for row, passed in pairs.items()]
    interviewed, passed = {i[1] for i in kept}, {i[1] for i in kept if i[3] == "Passed"}
    hires = [m for m in mart if m[6] is not None and m[10] > 0]
    today = dt.datetime.now(dt.timezone.utc).date()
    active = [(day, m) for m in mart if m[5] is not None for day in months(m[5], m[6] or today)]
    closed = [f for f in facts if f[4] is not None]
    opened = [(days(today, f[3]), f) for f in facts if f[7] == "Active" and f[3] is not None]
    monthly = {key: len(rows) for key, rows in grouped(hires, lambda m: (m[3], month(m[6])))}

    def spread(rows):
        values = [f[6] for f in rows if f[6] is not None]
        return (len(rows), *((sum(values) / len(values), min(values), max(values)) if values else (None,) * 3))

    alerts = {
        "interview_before_application": [
            ("raw_interviews", i.interview_id,
             f"interview_date ({i.interview_date}) is before applied_date ({a.applied_date})")
            for i in interviews if i.app_id is not None and i.interview_date is not None
            for a in raw_apps_of.get(i.app_id, ()) if a.applied_date is not None and i.interview_date < a.applied_date],
        "decision_before_application": [
            ("raw_applications", a.app_id,
             f"decision_date ({a.decision_date}) is before applied_date ({a.applied_date})")
            for a in applications if a.applied_date and a.decision_date and a.decision_date < a.applied_date],
        "duplicate_interview": [
            ("raw_interviews", i.interview_id, None if i.app_id is None or i.interview_date is None else
             f"Duplicate slot (app_id={i.app_id}, date={i.interview_date}, outcome={i.outcome})")
            for i in repeats]}
    alerts = {name: [(name, *row) for row in rows] for name, rows in alerts.items()}
    reasons = [("raw_candidates", r.candidate_id, r.loaded_at,
                "null_candidate_id" if r.candidate_id is None else "null_full_name")
               for r in candidates if r.candidate_id is None or r.full_name is None]
    reasons += [("raw_applications", r.app_id, r.loaded_at, "null_app_id" if r.app_id is None else
                 "null_candidate_id" if r.candidate_id is None else "invalid_role_level")
                for r in applications
                if r.app_id is None or r.candidate_id is None or r.role_level not in VALID_ROLES]
    reasons += [("raw_interviews", r.interview_id, r.loaded_at, "invalid_outcome")
                for r in interviews if r.outcome not in VALID_OUTCOMES]
    reasons += [("raw_interviews", r.interview_id, r.loaded_at, "duplicate_slot") for r in repeats]
    people = grouped(apps, lambda a: a[1])
    return {
        staging.stage_candidates_job: cands,
        staging.stage_applications_job: apps,
        staging.stage_interviews_job: kept,
        warehouse.build_quarantine_job: reasons,
        quality.dq_interview_before_application_job: alerts["interview_before_application"],
        quality.dq_decision_before_application_job: alerts["decision_before_application"],
        quality.dq_duplicate_interview_job: alerts["duplicate_interview"],
        quality.dq_alert_summary_job: [
            (name, "raw_applications" if name.startswith("decision") else "raw_interviews", len(rows),
             len({r[2] for r in rows} - {None}), sum(r[3] is None for r in rows)) for name, rows in alerts.items()],
        quality.staging_row_counts_job: [
            (name, len(raw[name]), len(rows), len(raw[name]) - len(rows)) for name, rows in zip(RAW_TABLES, (cands, apps, kept))],
        quality.raw_null_profile_job: [
            (name, column, len(raw[name]), sum(r[column] is None for r in raw[name]),
             sum(r[column] is not None and not trim(r[column]) for r in raw[name])
             if column in ("full_name", "source", "role_level", "outcome") else None)
            for name in RAW_TABLES for column in RAW_SCHEMAS[name].names],
        quality.dq_mart_repeated_applications_job: [
            (app, len(rows), len({m[1] for m in rows}), sum(m[10] for m in rows))
            for app, rows in grouped(mart, lambda m: m[0]) if len(rows) > 1],
        metrics.top_candidates_by_applications_job: [
            (person, len(rows), len({a[0] for a in rows}), rank) for person, rows in people
            if (rank := 1 + sum(len(others) > len(rows) for _, others in people)) <= 20],
        quality.orphan_applications_job: [a for a in apps if a[1] not in cands_of],
        quality.orphan_interviews_job: [i for i in kept if i[1] not in apps_of],
        model.dim_candidates_job: cands,
        model.fact_applications_job: facts,
        model.fact_interviews_job: [(*i, a[1], a[3]) for i, a in held],
        warehouse.build_mart_job: mart,
        metrics.monthly_active_applications_job: [
            (day, f"{day:%Y-%m}", len({m[0] for _, m in rows})) for day, rows in grouped(active, lambda r: r[0])],
        metrics.monthly_active_candidates_job: [
            (day, f"{day:%Y-%m}", len({m[1] for _, m in rows})) for day, rows in grouped(active, lambda r: r[0])],
        metrics.active_applications_by_role_job: [
            (*key, len({m[0] for _, m in rows})) for key, rows in grouped(active, lambda r: (r[0], r[1][4]))],
        metrics.monthly_hires_by_source_job: [(*key, count) for key, count in monthly.items()],
        metrics.cumulative_hires_by_source_job: [
            (source, day, f"{day:%Y-%m}", count,
             sum(n for (other, before), n in monthly.items() if other == source and before <= day))
            for (source, day), count in monthly.items()],
        metrics.monthly_hires_by_role_job: [
            (role, ORDER[role], day, len(rows)) for (role, day), rows in grouped(hires, lambda m: (m[4], month(m[6])))],
        metrics.hire_rate_by_source_job: [
            (source, len(rows), len(won := [m for m in rows if m[10] > 0]), rate(won, rows))
            for source, rows in grouped([m for m in mart if m[6]], lambda m: m[3])],
        metrics.source_quality_by_month_job: [
            (*key, len(rows), len(won := [m for m in rows if m[10] > 0]), rate(won, rows))
            for key, rows in grouped([m for m in mart if m[5]], lambda m: (m[3], month(m[5])))],
        metrics.hiring_funnel_by_role_job: [
            (role, ORDER[role], day, f"{day:%Y-%m}", len(ids := {m[0] for m in rows}),
             len(ids & interviewed), len(ids & passed),
             len({m[0] for m in rows if m[6] is not None and m[10] > 0}))
            for (role, day), rows in grouped([m for m in mart if m[5]], lambda m: (m[4], month(m[5])))],
        metrics.monthly_applications_by_source_job: [
            (*key, len(rows), len({m[1] for m in rows})) for key, rows in grouped(mart, lambda m: (m[3], month(m[5])))],
        metrics.expected_salary_by_role_job: [
            (role, ORDER[role], len(rows), len(pay := [m[9] for m in rows if m[9] is not None]),
             min(pay), max(pay), sum(map(float, pay)) / len(pay)) for role, rows in grouped(mart, lambda m: m[4])],
        metrics.time_to_decision_by_role_job: [
            (role, ORDER[role], *spread(rows)) for role, rows in grouped(closed, lambda f: f[2])],
        metrics.time_to_decision_by_role_month_job: [
            (role, ORDER[role], day, *spread(rows))
            for (role, day), rows in grouped(closed, lambda f: (f[2], month(f[4])))],
        metrics.open_application_aging_job: [
            (role, ORDER[role], len(rows), len({f[0] for _, f in rows}), min(a for a, _ in rows),
             sum(a for a, _ in rows) / len(rows), max(a for a, _ in rows))
            for role, rows in grouped(opened, lambda r: r[1][2])],
        metrics.interview_outcomes_by_month_job: [
            (*key, len(rows), len({i[1] for i, _ in rows}))
            for key, rows in grouped(held, lambda r: (month(r[0][2]), r[0][3]))],
    }


def bag(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, expected({name: read_raw(spark, folder, name).collect() for name in RAW_TABLES})


def test_every_job_returns_the_rows_worked_out_by_hand(spark, case):
    folder, results = case
    wrong = {}
    for job, rows in results.items():
        got, want = bag(job(spark, folder).collect()), bag(rows)
        if got != want:
            wrong[job.__name__] = (list((got - want).items())[:2], list((want - got).items())[:2])
    assert not wrong
