"""Worked examples for the calculator, questionnaire, sensor and community jobs."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from verdant.operators import community, footprint, sensors
from verdant.operators.ranking import sequence_number
from verdant.sources import sensor_posts

ACTIVITY_SCHEMA = (
    "activity_id bigint, member_id bigint, period string, electricity string, water string, waste string, "
    "transport string, gas string, transport_mode string, submitted_at timestamp"
)


def test_footprint_by_mode(spark):
    modes = ["Car", "bus", None, "Bus", "Train", "Bike", " Car", "Tram"]
    rows = [(i, 1, "2024-01", "250", " 3000 ", "30kg", "800", "50", m, dt.datetime(2024, 1, 1))
            for i, m in enumerate(modes)]
    df = footprint.normalize_activity(spark.createDataFrame(rows, ACTIVITY_SCHEMA))
    totals = {r.activity_id: round(r.total_kg, 2) for r in footprint.activity_footprint(df).collect()}
    assert totals == {0: 549.02, 1: 549.02, 2: 549.02, 3: 469.02, 4: 421.02, 5: 381.02, 6: 549.02, 7: 549.02}
    tiers = {r.category: r.tier for r in footprint.usage_suggestions(df.where("activity_id = 0")).collect()}
    assert tiers == {"electricity": "medium", "water": "low", "waste": "high", "transport": "high", "gas": "medium"}


def test_leading_numbers_and_blanks(spark):
    rows = [(1, None, None, "", None, "abc", "-5", "1e2x", "Car", dt.datetime(2024, 1, 1))]
    r = footprint.normalize_activity(spark.createDataFrame(rows, ACTIVITY_SCHEMA)).collect()[0]
    assert (r.electricity_kwh, r.water_m3, r.waste_kg, r.transport_km, r.gas_m3) == (0.0, 0.0, 0.0, -5.0, 100.0)


def test_travel_findings(spark):
    trips = spark.createDataFrame(
        [(1, 1, "1", "petrol", "1", "1", None), (2, 1, "1", "electric", "4", "4", None),
         (3, 1, "1", "diesel", "4", "8", None), (4, 1, "1", "hybrid", "5", "5", None),
         (5, 1, "1", "Petrol", " 2.0 ", "", None), (6, 1, "1", "petrol", "four", "1", None)],
        "trip_id bigint, member_id bigint, total_cars string, car_type string, persons_per_car string, "
        "total_persons string, submitted_at timestamp",
    )
    got = {}
    for r in footprint.travel_advice(trips).orderBy("trip_id", "position").collect():
        got.setdefault(r.trip_id, []).append(r.finding)
    assert got == {1: ["fossil_fuel", "carpool", "solo"], 2: ["electric", "carpool"], 3: ["fossil_fuel"],
                   5: ["carpool"], 6: ["fossil_fuel"]}


def _posts(spark, bodies, devices=None):
    received = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
    devices = devices or [1] * len(bodies)
    rows = [(i + 1, devices[i], received + dt.timedelta(minutes=i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "post_id bigint, device_id bigint, received_at timestamp, body string")


def test_sensor_bodies(spark):
    # Made-up posted bodies for the test, some deliberately broken (cut off, not an object).
    bodies = ['{"air_quality": 400, "weight": 2, "energy": "8", "extra": 1}', "{}", '{"energy": "high"}',
              "[]", '{"temperature": 2', '{"timestamp": "2024-03-01T10:00:00+02:00", "weight": " "}',
              '{"timestamp": 1709287200000}', '{"timestamp": "yesterday"}', '{"timestamp": "2024-03-01T10:00:00"}',
              '{"flow_rate": true}']
    parsed = sensor_posts.parse_sensor_posts(_posts(spark, bodies))
    reasons = {r.reading_id: r.reason for r in parsed.collect()}
    assert reasons == {1: None, 2: None, 3: "bad_value", 4: "bad_json", 5: "bad_json", 6: None, 7: None,
                       8: "bad_timestamp", 9: "bad_timestamp", 10: "bad_value"}
    ok = sensor_posts.accepted_readings(parsed)
    index = {r.reading_id: r.carbon_index for r in sensors.sensor_footprint(ok).collect()}
    assert index[1] == pytest.approx(287.0) and index[2] == 0.0
    ts = {r.reading_id: r.ts for r in ok.collect()}
    assert ts[6].astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 1, 8, 0, tzinfo=dt.timezone.utc)
    assert ts[7].astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
    assert ts[2].astimezone(dt.timezone.utc) == dt.datetime(2024, 3, 1, 12, 1, tzinfo=dt.timezone.utc)


def test_newest_ten_ignore_arrival_order(spark):
    order = [5, 11, 0, 3, 9, 1, 7, 2, 10, 4, 8, 6]
    bodies = [f'{{"timestamp": "2024-03-01T00:{m:02d}:00Z", "weight": {m}}}' for m in order]
    ok = sensor_posts.accepted_readings(sensor_posts.parse_sensor_posts(_posts(spark, bodies)))
    top = sensors.recent_sensor_readings(ok).orderBy("rank").collect()
    assert [r.weight for r in top] == [11, 10, 9, 8, 7, 6, 5, 4, 3, 2]
    snap = sensors.latest_sensor_snapshot(ok).collect()[0]
    assert snap.weight == 11


def test_scores_and_ranks(spark):
    # Made-up members and challenge events for the test.
    members = spark.createDataFrame(
        [(1, 10, "Ana", 2), (2, 10, "Bo", 0), (3, 11, "Cy", 0)],
        "member_id bigint, org_id bigint, name string, green_score bigint",
    )
    events = spark.createDataFrame(
        [(1, 2), (2, 2), (3, 3), (4, 99)], "event_id bigint, member_id bigint"
    )
    scores = community.challenge_scores(events, members)
    assert {r.member_id: r.score for r in scores.collect()} == {1: 2, 2: 2, 3: 1}
    ranks = {r.member_id: r.rank for r in community.leaderboard(scores, members).collect()}
    assert ranks == {1: 1, 2: 2, 3: 3}
    assert [r.member_id for r in community.unknown_member_events(events, members).collect()] == [99]


ORG_SCHEMA = "org_id bigint, org_name string, email string, pass_key string"
SIGNUP_SCHEMA = "request_id bigint, org_name string, email string, pass_key string"


def _sequential(stored, requests):
    emails = {e.lower() for _, _, e, _ in stored}
    keys = {k for _, _, _, k in stored}
    out = {}
    for rid, name, email, key in sorted(requests):
        if not name:
            reason = "missing_name"
        elif not email:
            reason = "missing_email"
        elif email.lower() in emails:
            reason = "email_taken"
        elif key in keys:
            reason = "pass_key_taken"
        else:
            reason = None
            emails.add(email.lower())
            keys.add(key)
        out[rid] = reason
    return out


def test_signups_in_request_order(spark):
    # Made-up roster, emails and pass keys for the test.
    stored = [(1, "Old", "a@example.org", "K0")]
    requests = [(1, "New", "A@example.org", "K9"), (2, "N1", "e1", "k1"), (3, "N2", "e2", "k1"),
                (4, "N3", "e2", "k2"), (5, "N4", "E1", "k3"), (6, " ", "e5", "K0"), (7, "", "e6", "k6"),
                (8, "N8", None, "k8")]
    got = community.register_organizations(
        spark.createDataFrame(requests, SIGNUP_SCHEMA), spark.createDataFrame(stored, ORG_SCHEMA)
    )
    assert {r.request_id: r.reason for r in got.collect()} == _sequential(stored, requests)


def test_signups_match_sequential_replay(spark):
    # Made-up sign-ups with random clashes of emails and pass keys, for the test.
    rng = random.Random(7)
    stored = [(i, f"S{i}", f"s{i}@x", f"SK{i}") for i in range(5)]
    requests = []
    for rid in range(1, 80):
        email = rng.choice([f"e{rng.randrange(12)}@x", f"E{rng.randrange(12)}@x", f"s{rng.randrange(5)}@x", None])
        key = rng.choice([f"k{rng.randrange(15)}", f"SK{rng.randrange(5)}"])
        name = rng.choice(["n", "", None, " "] + ["n"] * 6)
        requests.append((rid, name, email, key))
    got = community.register_organizations(
        spark.createDataFrame(requests, SIGNUP_SCHEMA), spark.createDataFrame(stored, ORG_SCHEMA)
    )
    assert {r.request_id: r.reason for r in got.collect()} == _sequential(stored, requests)


def test_range_numbering_equals_plain_order(spark):
    rng = random.Random(3)
    rows = [(rng.choice([None, 1, 2]), rng.randrange(0, 5), rng.randrange(0, 50000), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g bigint, score bigint, member bigint, id bigint")
    from pyspark.sql import functions as F

    numbered = sequence_number(
        df.repartition(5),
        order=[F.col("score").desc(), F.col("member").asc(), F.col("id").asc()],
        partition_by=["g"],
    )
    got = {r.id: r.seq for r in numbered.collect()}
    want = {}
    for g in {None, 1, 2}:
        part = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2], r[3]))
        want.update({r[3]: i + 1 for i, r in enumerate(part)})
    assert got == want
