"""Ids of members and organizations over several loads, and which sensor bodies are refused. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime

import pytest

from verdant.plans import community
from verdant.sources import sensor_posts

NOW = datetime(2024, 5, 1)
ORG = "org_id bigint, org_name string, email string, pass_key string"
SIGNUP = "request_id bigint, org_name string, email string, pass_key string, requested_at timestamp"


def signups(spark, ids):
    return spark.createDataFrame([(i, f"org {i}", f"{i}@example.com", f"key {i}", NOW) for i in ids], SIGNUP)


def test_ids_stay_unique_while_the_roster_grows(spark, tmp_path):
    target, added = str(tmp_path), f"{tmp_path}/added_organizations"
    roster = [(i, f"old {i}", f"old{i}@example.com", f"old {i}") for i in range(1, 11)]
    community.load_organizations(signups(spark, [4, 5]), spark.createDataFrame(roster, ORG), target)
    grown = roster + [(11, "own", "own@example.com", "own"), (12, "more", "more@example.com", "more")]
    for _ in range(2):
        decided = community.load_organizations(signups(spark, [1, 2, 3]), spark.createDataFrame(grown, ORG), target)
    assert {r.status for r in decided.collect()} == {"accepted"}
    rows = spark.read.parquet(added).collect()
    assert sorted(r.request_id for r in rows) == [1, 2, 3, 4, 5]
    assert len({r.org_id for r in rows} | {r[0] for r in roster}) == 15
    assert min(r.org_id for r in rows if r.request_id < 4) > 12


def test_member_ids_stay_unique(spark, tmp_path):
    orgs = spark.createDataFrame([(1, "a", "a@example.com", "a")], ORG)
    members = spark.createDataFrame([(7, 1)], "member_id bigint, org_id bigint")
    for ids in ([0, 3], [1, 2], [1, 2]):
        batch = spark.createDataFrame([(i, f"n{i}", "a", NOW) for i in ids], "request_id bigint, name string, pass_key string, requested_at timestamp")
        community.load_members(batch, orgs, members, str(tmp_path))
    rows = spark.read.parquet(f"{tmp_path}/added_members").collect()
    assert len(rows) == 4 and len({r.member_id for r in rows} | {7}) == 5
    assert {(r.org_id, r.green_score) for r in rows} == {(1, 0)}


@pytest.mark.parametrize("body, reason", [
    ("{'temperature':1}", "bad_json"),
    ('{"temperature":NaN}', "bad_json"),
    ('{"temperature":Infinity}', "bad_json"),
    ('{"temperature":"NaN"}', "bad_value"),
    ('{"timestamp":{"a":1,"a":2}}', "bad_timestamp"),
    ('{"timestamp":{"a":1}}', "bad_timestamp"),
    ('{"timestamp":null}', None),
    ('{"note":"timestamp"}', None),
    ('{}', None),
])
def test_bodies_are_strict_json(spark, body, reason):
    posts = spark.createDataFrame([(1, 2, NOW, body)], "post_id bigint, device_id bigint, received_at timestamp, body string")
    found = sensor_posts.parse_sensor_posts(posts).first()
    assert found.reason == reason
    assert sensor_posts.accepted_posts(posts).count() == (reason is None)
