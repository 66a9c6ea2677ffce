"""Repaired, anonymized and quarantined raw tables, and reports as they stood, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from hirelake.plans.loading import ingest_damaged_exports
from hirelake.plans.metrics import hires
from hirelake.plans.model import dm_hiring_process
from hirelake.plans.reported import hires_as_reported
from hirelake.plans.retention import anonymize_expired_candidates
from hirelake.plans.spellings import repair_category_spellings
from hirelake.plans.staging import stage_applications, stage_candidates, stage_interviews
from hirelake.runtime import fresh_location
from hirelake.schemas import (
    KNOWN_SOURCES,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    RAW_TABLES,
    VALID_OUTCOMES,
    VALID_ROLES,
    WHITESPACE,
)
from hirelake.sources.raw import read_raw_tables

AS_OF = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def raw(spark, odd):
    return read_raw_tables(spark, odd)


@pytest.fixture(scope="module")
def rows(raw):
    return {table: raw[table].collect() for table in RAW_TABLES}


def test_hires_as_reported(raw):
    def hired(until):
        known = [raw[table].where(f"loaded_at < '{until}T00:00:00Z'") for table in RAW_TABLES]
        return Counter(m.decision_date.replace(day=1) for m in hires(dm_hiring_process(*known)).collect())

    found = defaultdict(dict)
    for r in hires_as_reported(raw).collect():
        found[r.load_month][r.hire_month] = r.hires, r.reported_share
    last, months = max(found), sorted(found)
    final = hired("2100-01-01")
    for month in (months[0], months[len(months) // 2], last):
        want = hired((month + dt.timedelta(31)).replace(day=1))
        assert found[month] == {hire: (n, pytest.approx(n / final[hire])) for hire, n in want.items()}
    assert all(share == 1 for _, share in found[last].values())


def test_spellings_are_repaired_once(spark, raw, rows):
    def letters(text):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text if c not in WHITESPACE + "-")

    columns = {RAW_CANDIDATES: ("source", KNOWN_SOURCES), RAW_APPLICATIONS: ("role_level", VALID_ROLES),
               RAW_INTERVIEWS: ("outcome", VALID_OUTCOMES)}
    folder, want = fresh_location(spark, "repaired-test"), Counter()
    found = repair_category_spellings(raw, folder)
    copies = read_raw_tables(spark, folder)
    for table, (column, intended) in columns.items():
        names, expected = {letters(value): value for value in intended}, Counter()
        for r in rows[table]:
            old = r[column]
            new = old if old is None else names.get(letters(old), old)
            want[table, column, old, new] += new != old
            expected[tuple({**r.asDict(), column: new}.values())] += 1
        assert Counter(map(tuple, copies[table].collect())) == expected
    assert {tuple(r)[:4]: r.rows for r in found.collect()} == {key: n for key, n in want.items() if n}
    assert found.columns == ["source_table", "column_name", "stored_value", "repaired_value", "rows"]
    assert repair_category_spellings(copies, fresh_location(spark, "repaired-test")).count() == 0


def test_expired_candidates_lose_names_salaries_and_notes(spark, raw, rows):
    apps, days, lost = defaultdict(set), defaultdict(list), defaultdict(lambda: [0, 0, 0])
    for r in rows[RAW_CANDIDATES]:
        days[r.candidate_id].append(r.profile_created_date)
        lost[r.candidate_id][0] += r.full_name is not None
    for r in rows[RAW_APPLICATIONS]:
        days[r.candidate_id] += [r.applied_date, r.decision_date]
        lost[r.candidate_id][1] += r.expected_salary is not None
        if r.app_id is not None and r.candidate_id is not None:
            apps[r.app_id].add(r.candidate_id)
    for r in rows[RAW_INTERVIEWS]:
        for candidate in apps.get(r.app_id, ()):
            days[candidate].append(r.interview_date)
            lost[candidate][2] += r.outcome is not None and r.outcome not in VALID_OUTCOMES
    want = {}
    for candidate, met in days.items():
        last = max((day for day in met if day), default=None)
        if candidate is not None and last and (AS_OF - last).days > 730:
            want[candidate] = (last, *lost[candidate])
    folder = fresh_location(spark, "anonymized-test")
    found = anonymize_expired_candidates(raw, folder, AS_OF)
    assert want and {r.candidate_id: tuple(r)[1:] for r in found.collect()} == want

    copies = read_raw_tables(spark, folder)
    gone = {app for app, people in apps.items() if people & want.keys()}
    assert Counter(map(tuple, copies[RAW_CANDIDATES].collect())) == Counter(
        (r[0], "Removed" if r[0] in want and r[1] is not None else r[1], *r[2:]) for r in rows[RAW_CANDIDATES])
    assert Counter(map(tuple, copies[RAW_APPLICATIONS].collect())) == Counter(
        (*r[:5], None if r.candidate_id in want else r[5], r[6]) for r in rows[RAW_APPLICATIONS])
    assert Counter(map(tuple, copies[RAW_INTERVIEWS].collect())) == Counter(
        (*r[:3], None if r.app_id in gone and r.outcome not in VALID_OUTCOMES else r[3], r[4]) for r in rows[RAW_INTERVIEWS])
    for table, stage in zip(RAW_TABLES, (stage_candidates, stage_applications, stage_interviews)):
        assert stage(copies[table]).count() == stage(raw[table]).count()


def test_broken_records_are_set_aside_whole(spark, tmp_path):
    # Made-up exports; the broken lines are meant to be broken.
    time = "2024-05-01T00:00:00.000000Z"
    sound = [f'1,"Lee, ""Ann""\nMarie",Referral,2024-01-02,{time}', f',"",,,{time}', "3,Bo,,,"]
    broken = {
        f"A4,Cy,Referral,2024-01-02,{time}": "invalid_id",
        f'5,"Di\n, x",Referral,31/12/2024,{time}': "invalid_date",
        "6,Ed,Referral,2024-01-02,yesterday": "invalid_date",
        '7,"Flo, ""F""",Referral,2024-01-02': "missing_field",
        f'8,"Gus\nG",Referral,2024-01-02,{time},x': "extra_field",
        f"9,Hal,Referral,2024-01-02,{time},,": "extra_field",
    }
    headers = {
        RAW_CANDIDATES: "candidate_id,full_name,source,profile_created_date,loaded_at",
        RAW_APPLICATIONS: "app_id,candidate_id,role_level,applied_date,decision_date,expected_salary,loaded_at",
        RAW_INTERVIEWS: "interview_id,app_id,interview_date,outcome,loaded_at"}
    lines = {RAW_CANDIDATES: [*sound, *broken], RAW_APPLICATIONS: [f"1,2,Junior,2024-01-02,,many,{time}"], RAW_INTERVIEWS: []}
    for table, header in headers.items():
        (tmp_path / table).mkdir()
        (tmp_path / table / "part.csv").write_text("\n".join([header, *lines[table]]) + "\n", encoding="utf-8")
    landed, aside = fresh_location(spark, "landed-test"), fresh_location(spark, "aside-test")
    counts = ingest_damaged_exports(spark, str(tmp_path), landed, aside)
    assert {(r.source_table, r.reason): r.records for r in counts.collect()} == {
        (RAW_CANDIDATES, "none"): 3, (RAW_APPLICATIONS, "invalid_value"): 1,
        **{(RAW_CANDIDATES, reason): n for reason, n in Counter(broken.values()).items()}}
    kept = spark.read.parquet(f"{landed}/{RAW_CANDIDATES}").collect()
    assert {(r.candidate_id, r.full_name, r.source) for r in kept} == {
        (1, 'Lee, "Ann"\nMarie', "Referral"), (None, "", None), (3, "Bo", None)}
    found = spark.read.parquet(aside).where(f"source_table = '{RAW_CANDIDATES}'").collect()
    assert {r.record: r.reason for r in found} == broken
