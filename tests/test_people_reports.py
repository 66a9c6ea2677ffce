"""Reports on candidates, openings and interviewers against loops over the rows in plain Python."""

from __future__ import annotations

import datetime as dt
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby
from statistics import median

import pytest

from hirelake.plans import interviewers, profiles, sharing, waiting
from hirelake.plans.model import fact_applications, mart_from_folder
from hirelake.plans.staging import stage_applications, stage_candidates, stage_interviews
from hirelake.runtime import fresh_location
from hirelake.schemas import (
    APPLICATION_OPENINGS,
    INTERVIEW_PANELS,
    RAW_APPLICATIONS,
    RAW_CANDIDATES,
    RAW_INTERVIEWS,
    RAW_OPENINGS,
    STAGES,
    VALID_ROLES,
    WHITESPACE,
)
from hirelake.sources.raw import read_raw

ORDER = {role: place for place, role in enumerate(VALID_ROLES, 1)}
AS_OF = dt.date(2025, 6, 30)


def low(*values):
    """Sorts None below everything else."""
    return tuple((value is not None, value) if value is not None else (False,) for value in values)


def bag(rows):
    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows)


@pytest.fixture(scope="module")
def mart(spark, odd):
    return mart_from_folder(spark, odd).cache()


@pytest.fixture(scope="module")
def staged(spark, odd):
    """Staged applications and interviews, and panels with the place of their stage."""
    def place(text):
        names = [stage.lower() for stage in STAGES]
        text = (text or "").strip(WHITESPACE).lower()
        return names.index(text) + 1 if text in names else None

    panels = {(r.interview_id, r.interviewer_id, place(r.stage)) for r in read_raw(spark, odd, INTERVIEW_PANELS).collect()}
    by_interview = defaultdict(set)
    for interview, interviewer, stage in panels:
        by_interview[interview].add((interviewer, stage))
    return (stage_applications(read_raw(spark, odd, RAW_APPLICATIONS)).collect(),
            stage_interviews(read_raw(spark, odd, RAW_INTERVIEWS)).collect(), by_interview)


def test_people_with_equal_names_are_grouped(spark):
    # Made-up names: 1-2-3 hang together through different names, 8 and 9 through NFC and NFD.
    rows = [(3, "Ann  Lee"), (2, "ann lee "), (2, "A. Lee"), (1, "a. LEE"), (4, "Bo"), (5, None), (6, "​"), (7, " "),
            (9, unicodedata.normalize("NFD", "Zoë Å")), (8, "ZOË å"), (4, "Bo"), (10, "​")]
    found = profiles.possible_duplicate_candidates(spark.createDataFrame(rows, "candidate_id long, full_name string"))
    assert found.columns == ["candidate_id", "group_id", "group_size"]
    assert bag(found.collect()) == bag([(1, 1, 3), (2, 1, 3), (3, 1, 3), (8, 8, 2), (9, 8, 2)])


def test_groups_of_all_candidates(spark, odd):
    rows = stage_candidates(read_raw(spark, odd, RAW_CANDIDATES))
    group, names = {}, defaultdict(set)
    for r in rows.collect():
        group[r.candidate_id] = r.candidate_id
        names["".join(unicodedata.normalize("NFC", r.full_name).lower().split())].add(r.candidate_id)
    names.pop("", None)
    changed = True
    while changed:
        changed = False
        for ids in names.values():
            least = min(group[i] for i in ids)
            changed |= any(group[i] != least for i in ids)
            group |= {i: least for i in ids}
    sizes = Counter(group.values())
    assert bag(profiles.possible_duplicate_candidates(rows).collect()) == bag(
        [(i, g, sizes[g]) for i, g in group.items() if sizes[g] > 1])


def history(rows):
    states = {}
    for r in rows:
        if r.candidate_id is not None and r.full_name is not None:
            state = (r.full_name.strip(WHITESPACE), r.source and r.source.strip(WHITESPACE), r.profile_created_date)
            key = (r.candidate_id, r.loaded_at)
            states[key] = max(states.get(key, state), state, key=lambda s: low(*s))
    result = []
    for candidate, loads in groupby(sorted(states), key=lambda key: key[0]):
        runs = [(states[first[0]], first[0][1]) for _, same in groupby(loads, key=states.get) if (first := list(same))]
        for (state, start), end in zip(runs, [*[start for _, start in runs[1:]], None]):
            result.append((candidate, *state, start, end, end is None))
    return bag(result)


def test_history_is_the_same_in_loads_and_at_once(spark, odd):
    raw = read_raw(spark, odd, RAW_CANDIDATES)
    want = history(raw.collect())
    assert bag(profiles.candidate_history(raw).collect()) == want
    folder, cut = fresh_location(spark, "history-test"), "2022-01-01T00:00:00Z"
    for load in (f"loaded_at < '{cut}'", f"loaded_at < '{cut}'", f"loaded_at >= '{cut}'"):
        found = profiles.add_to_candidate_history(folder, raw.where(load), buckets=3)
    assert bag(found.collect()) == want


def test_values_that_return_start_a_new_version(spark):
    loads = [(1, "A", "x"), (1, "A ", "x"), (1, "B", "x"), (1, "A", "x"), (1, "A", None), (2, None, "x"), (None, "C", "x")]
    raw = spark.createDataFrame([(i, name, source, None, dt.datetime(2024, 1, day)) for day, (i, name, source) in enumerate(loads, 1)],
                                read_raw_schema())
    found = profiles.candidate_history(raw).orderBy("valid_from").collect()
    assert [(r.full_name, r.source, r.valid_from.day, r.is_current) for r in found] == [
        ("A", "x", 1, False), ("B", "x", 3, False), ("A", "x", 4, False), ("A", None, 5, True)]


def read_raw_schema():
    return "candidate_id long, full_name string, source string, profile_created_date date, loaded_at timestamp"


def test_undecided_share(staged, spark, odd):
    waits = defaultdict(list)
    for a in staged[0]:
        if a.applied_date and a.applied_date <= AS_OF and not (a.decision_date and a.decision_date < a.applied_date):
            decided = a.decision_date is not None and a.decision_date <= AS_OF
            waits[a.role_level].append((((a.decision_date if decided else AS_OF) - a.applied_date).days, decided))
    want = []
    for role, rows in waits.items():
        share = 1.0
        for day in sorted({day for day, decided in rows if decided}):
            risk, done = sum(d >= day for d, _ in rows), rows.count((day, True))
            share *= 1 - done / risk
            want.append((role, ORDER[role], day, risk, done, share))
    facts = fact_applications(stage_applications(read_raw(spark, odd, RAW_APPLICATIONS)))
    assert bag(waiting.undecided_share_by_day(facts, AS_OF).collect()) == bag(want)


def test_expected_hires(spark, mart):
    waits = defaultdict(list)
    for m in mart.collect():
        if m.applied_date and m.applied_date <= AS_OF and not (m.decision_date and m.decision_date < m.applied_date):
            decided = m.decision_date is not None and m.decision_date <= AS_OF
            waits[m.role_level].append((((m.decision_date if decided else AS_OF) - m.applied_date).days, decided,
                                        decided and m.passed_interview_count > 0))
    want = []
    for role, rows in waits.items():
        last = max(day for day, _, _ in rows)
        ended, hired, at = (Counter(d for d, *marks in rows if test(marks)) for test in (
            lambda marks: marks[0], lambda marks: marks[1], lambda marks: True))
        risk, share = {last + 1: 0}, {-1: 1.0}
        for day in range(last, -1, -1):
            risk[day] = risk[day + 1] + at[day]
        for day in range(last + 1):
            share[day] = share[day - 1] * (1 - ended[day] / risk[day])
        waiting_now = [day for day, decided, _ in rows if not decided]
        chances = sum(share[day - 1] / share[w] * hired[day] / risk[day]
                      for w in waiting_now for day in range(w + 1, min(w + 90, last) + 1))
        if waiting_now:
            want.append((role, ORDER[role], len(waiting_now), chances))
    assert want and bag(waiting.expected_hires_by_role(mart, AS_OF).collect()) == bag(want)


def test_waiting_time_between_steps(spark, odd, staged):
    applications, interviews, panels = staged
    names, held = ["Applied", *STAGES, "Decided"], defaultdict(dict)
    for i in interviews:
        for stage in {stage for _, stage in panels.get(i.interview_id, ()) if stage and i.interview_date}:
            held[i.app_id][stage] = min(held[i.app_id].get(stage, i.interview_date), i.interview_date)
    moves = defaultdict(list)
    for app, role, applied, decided in {(a.app_id, a.role_level, a.applied_date, a.decision_date) for a in applications}:
        steps = [(applied, 0), *[(day, stage) for stage, day in held.get(app, {}).items()], (decided, 5)]
        steps = sorted(step for step in steps if step[0])
        for (start, a), (end, b) in zip(steps, steps[1:]):
            moves[role, names[a], names[b]].append((end - start).days)
    want = [(*move, len(days), sum(days) / len(days), float(median(days))) for move, days in moves.items()]
    assert bag(waiting.waiting_time_between_steps_job(spark, odd).collect()) == bag(want)


def test_reapplications(spark, odd):
    raw = read_raw(spark, odd, RAW_APPLICATIONS)
    latest = {}
    for r in raw.collect():
        if None not in (r.app_id, r.candidate_id, r.applied_date) and r.role_level in VALID_ROLES:
            rank = low(r.loaded_at, r.applied_date, r.decision_date, r.role_level)
            latest[r.candidate_id, r.app_id] = max(latest.get((r.candidate_id, r.app_id), (rank, r)), (rank, r), key=lambda x: x[0])
    people = defaultdict(list)
    for _, r in latest.values():
        people[r.candidate_id].append(r)
    want = []
    for rows in people.values():
        rows.sort(key=lambda r: (r.applied_date, r.app_id))
        decisions = sorted(r.decision_date for r in rows if r.decision_date and r.decision_date >= r.applied_date)
        for before, r in zip(rows, rows[1:]):
            last = max((d for d in decisions if d < r.applied_date), default=None)
            if last or before.role_level != r.role_level:
                want.append((r.candidate_id, r.app_id, r.role_level, r.applied_date, before.app_id, before.role_level,
                             (r.applied_date - before.applied_date).days, last, last and (r.applied_date - last).days))
    assert bag(waiting.candidate_reapplications(raw).collect()) == bag(want)


def test_openings_are_filled_by_their_last_hire(spark, odd, mart):
    openings, links = read_raw(spark, odd, RAW_OPENINGS), read_raw(spark, odd, APPLICATION_OPENINGS)
    hired, latest, linked = {}, {}, defaultdict(set)
    for m in mart.collect():
        if m.decision_date and m.passed_interview_count > 0:
            hired[m.app_id] = min(hired.get(m.app_id, m.decision_date), m.decision_date)
    for link in links.collect():
        linked[link.opening_id].add(link.app_id)
    for o in openings.collect():
        rank = low(o.loaded_at, o.opened_date, o.positions, o.role_level)
        latest[o.opening_id] = max(latest.get(o.opening_id, (rank, o)), (rank, o), key=lambda x: x[0])
    want = []
    for number, (_, o) in latest.items():
        if number is not None:
            days = sorted(hired[a] for a in linked[number] if a in hired)
            filled = days[o.positions - 1] if o.positions and 1 <= o.positions <= len(days) else None
            want.append((number, o.role_level, o.opened_date, o.positions, len(days), filled,
                         (filled - o.opened_date).days if filled and o.opened_date else None))
    assert bag(waiting.opening_time_to_fill(openings, links, mart).collect()) == bag(want)


def test_funnel(spark, odd, staged):
    applications, interviews, panels = staged
    reached, passed = defaultdict(set), defaultdict(set)
    for i in interviews:
        stages = {stage for _, stage in panels.get(i.interview_id, ()) if stage}
        reached[i.app_id] |= stages
        passed[i.app_id] |= stages if i.outcome == "Passed" else set()
    counts = defaultdict(lambda: [0, 0, 0])
    for app, role in {(a.app_id, a.role_level) for a in applications}:
        for stage in reached.get(app, ()):
            found = counts[role, stage]
            found[0] += 1
            found[1] += stage in passed[app]
            found[2] += max(reached[app]) > stage
    want = [(role, ORDER[role], STAGES[stage - 1], stage, *found) for (role, stage), found in counts.items()]
    assert bag(interviewers.interview_stage_funnel_job(spark, odd).collect()) == bag(want)


def test_interviewers(spark, odd, staged):
    _, interviews, panels = staged
    verdicts, load = [], defaultdict(list)
    for i in interviews:
        judges = panels.get(i.interview_id, set())
        verdicts += [(who, stage, i.outcome == "Passed") for who, stage in judges if who is not None and i.outcome != "No Show"]
        for who in {who for who, _ in judges if who is not None and i.interview_date}:
            load[who, i.interview_date - dt.timedelta(i.interview_date.weekday())].append(i)
    rates = {stage: [p for _, s, p in verdicts if s == stage] for stage in {v[1] for v in verdicts}}
    rates = {stage: sum(found) / len(found) for stage, found in rates.items()}
    people = defaultdict(list)
    for who, stage, won in verdicts:
        people[who].append((won, rates[stage]))
    want = [(who, len(rows), won := sum(w for w, _ in rows), due := sum(r for _, r in rows), won / due if due else None)
            for who, rows in people.items()]
    assert bag(interviewers.interviewer_calibration_job(spark, odd).collect()) == bag(want)
    want = [(*key, len(rows), len({i.app_id for i in rows} - {None}), sum(i.outcome == "No Show" for i in rows),
             max(Counter(i.interview_date for i in rows).values())) for key, rows in load.items()]
    assert bag(interviewers.interviewer_load_by_week_job(spark, odd).collect()) == bag(want)


def test_shared_mart_hides_people(spark, mart):
    import hashlib
    import hmac

    secret = b"made up for the test"

    def key(kind, number):
        return hmac.new(secret, f"{kind}:{number}".encode(), hashlib.sha256).hexdigest()

    groups = defaultdict(list)
    for m in mart.collect():
        groups[m.candidate_source, m.role_level, m.applied_date and m.applied_date.year].append(m)
    want = [(key("candidate", m.candidate_id), key("application", m.app_id), *group, m.pipeline_status, m.days_to_decision,
             m.passed_interview_count) for group, rows in groups.items() if len({m.candidate_id for m in rows}) >= 5 for m in rows]
    shared = sharing.share_hiring_mart(mart, secret)
    assert shared.columns == sharing.SHARED_COLUMNS and bag(shared.collect()) == bag(want)
    assert not {r.app_key for r in shared.collect()} & {r.app_key for r in sharing.share_hiring_mart(mart, b"another").collect()}
