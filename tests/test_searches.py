"""As-of scores, usage shifts and name suggestions against plain searches over all possibilities."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same
from verdant.operators import community, names, shifts
from verdant.plans import community as community_jobs
from verdant.plans import footprints


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_scores_at_submission(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(footprints.score_at_submission(spark, data_dir), footprints.SCORE_AT_SUBMISSION_SQL, data_dir)


def test_event_at_the_very_time_of_a_submission_counts(spark):
    # Made-up member with events on three days.
    day = [dt.datetime(2024, 3, d) for d in range(1, 10)]
    events = spark.createDataFrame([(1, day[0]), (1, day[4]), (1, day[8]), (9, day[0])], "member_id long, ts timestamp")
    sent = spark.createDataFrame(
        [(1, 1, day[4], 2.0), (2, 1, day[7], 2.0), (3, 1, day[0] - dt.timedelta(microseconds=1), 2.0), (4, None, day[7], 2.0), (5, 9, day[7], 2.0)],
        "activity_id long, member_id long, submitted_at timestamp, total_kg double",
    )
    members = spark.createDataFrame([(1, 2)], "member_id long, green_score long")
    found = {r.activity_id: (r.challenges, r.score, r.last_challenge) for r in community.score_at_submission(sent, members, events).collect()}
    assert found == {1: (2, 4, day[4]), 2: (2, 4, day[4]), 3: (0, 2, None), 4: (None, None, None), 5: (None, None, None)}


def plain_starts(totals, least, penalty):
    """Every division into periods, judged by cost, then number, then starts."""
    rank = pd.Series(totals).rank().to_numpy()
    found = []
    for periods in range(1, len(rank) // least + 1):
        for cuts in itertools.combinations(range(least, len(rank) - least + 1), periods - 1):
            edges = [0, *cuts, len(rank)]
            if min(np.diff(edges)) >= least:
                cost = sum(((rank[a:b] - rank[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:]))
                found.append((round(cost + penalty * rank.var() * (periods - 1), 6), periods, list(cuts)))
    return min(found)[2] if found and rank.var() else []


def test_shifts_equal_the_best_of_all_divisions():
    rng = random.Random(2)
    for _ in range(150):
        level = rng.choice([0, 1, 5])
        totals = [rng.choice([1, 2, 3]) + level * (i > 6) - level * (i > 11) for i in range(rng.randint(0, 17))]
        least, penalty = rng.choice([2, 3, 4]), rng.choice([0.5, 1.0, 3.0])
        assert shifts.period_starts(np.array(totals, float), least, penalty) == plain_starts(totals, least, penalty), (totals, least, penalty)


def test_planted_shift_is_found_and_steady_meters_have_none(spark):
    # Made-up meters: 1 doubles its use on 10 April, 2 is noisy but steady, 3 is constant, 4 has few days.
    rng, start = np.random.default_rng(1), dt.date(2024, 1, 1)
    rows = [(m, start + dt.timedelta(days=i), float(v)) for m, values in {
        1: np.append(rng.normal(10, 1, 100), rng.normal(20, 1, 60)), 2: rng.normal(10, 1, 160), 3: np.full(160, 4.0), 4: np.arange(40.0),
    }.items() for i, v in enumerate(values)]
    found = shifts.usage_shifts(spark.createDataFrame(rows, "meter_id long, date date, day_sum double")).collect()
    assert [(r.meter_id, r.start_date, r.dates) for r in found] == [(1, dt.date(2024, 4, 10), 60)]
    assert abs(found[0].before - 10) < 0.5 and abs(found[0].after - 20) < 0.5


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain_suggestions(logins, members):
    out = {}
    for login, org, name in logins:
        asked = (name or "").strip(" ").lower()
        near = sorted((d, m) for m, o, n in members if o == org and asked and 5 * (d := edits(asked, n.strip(" ").lower())) <= len(asked))
        out[login] = (org, near[0][1], near[0][0], sum(d == near[0][0] for d, _ in near)) if near else (org, None, None, 0)
    return out


def test_suggestions_equal_comparing_all_pairs(spark):
    rng = random.Random(4)  # made-up names over few letters, so that many lie near each other
    members = [(i, i % 3, " ".join("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(rng.randint(1, 3)))) for i in range(300)]
    logins = [(i, i % 3, rng.choice(["", " "]) + "".join(rng.choice([c, c, c, c, c, "", "a", "é" + c]) for c in rng.choice(members)[2]).upper()) for i in range(400)]
    logins += [(1000, 1, None), (1001, 1, "  "), (1002, 7, "nobody"), (1003, 1, "a" * 5000)]
    found = names.name_suggestions(
        spark.createDataFrame(logins, "login_id long, org_id long, name string"), spark.createDataFrame(members, "member_id long, org_id long, name string")
    ).collect()
    assert len(found) == len(logins)
    assert {r.login_id: (r.org_id, r.member_id, r.distance, r.alike) for r in found} == plain_suggestions(logins, members)


def test_suggestions_of_the_stored_tables(spark, small_dir):
    def table(name):
        return pq.read_table(f"{small_dir}/{name}.parquet").to_pylist()

    org = {o["pass_key"]: o["org_id"] for o in table("organizations")}
    members = [(m["member_id"], m["org_id"], m["name"]) for m in table("members")]
    known = {(o, n) for _, o, n in members}
    logins = [(x["login_id"], org[x["pass_key"]], x["name"]) for x in table("logins") if x["pass_key"] in org]
    expected = plain_suggestions([x for x in logins if x[1:] not in known], members)
    found = community_jobs.login_name_suggestions(spark, small_dir)
    assert {r.login_id: (r.org_id, r.member_id, r.distance, r.alike) for r in found.collect()} == expected
