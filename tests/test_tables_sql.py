"""Footprint, community and sensor jobs equal their reference SQL on small and odd tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same
from verdant.plans import community, footprints, sensors

CASES = [
    ("normalize_activity", footprints.normalize_activity, footprints.NORMALIZE_ACTIVITY_SQL),
    ("transport_emissions", footprints.transport_emissions, footprints.TRANSPORT_EMISSIONS_SQL),
    ("activity_footprint", footprints.activity_footprint, footprints.ACTIVITY_FOOTPRINT_SQL),
    ("usage_suggestions", footprints.usage_suggestions, footprints.USAGE_SUGGESTIONS_SQL),
    ("travel_advice", footprints.travel_advice, footprints.TRAVEL_ADVICE_SQL),
    ("member_period_footprint", footprints.member_period_footprint, footprints.MEMBER_PERIOD_FOOTPRINT_LATEST_SQL),
    ("organization_footprint_summary", footprints.organization_footprint_summary,
     footprints.ORGANIZATION_FOOTPRINT_SUMMARY_SQL),
    ("register_organizations", community.register_organizations, community.REGISTER_ORGANIZATIONS_SQL),
    ("enroll_members", community.enroll_members, community.ENROLL_MEMBERS_SQL),
    ("roster_load", community.roster_load, community.ROSTER_LOAD_SQL),
    ("resolve_members", community.resolve_members, community.RESOLVE_MEMBERS_SQL),
    ("member_directory", community.member_directory, community.MEMBER_DIRECTORY_SQL),
    ("organization_directory", community.organization_directory, community.ORGANIZATION_DIRECTORY_SQL),
    ("challenge_scores", community.challenge_scores, community.CHALLENGE_SCORES_SQL),
    ("leaderboard", community.leaderboard, community.LEADERBOARD_SQL),
    ("ingest_sensor_json", sensors.ingest_sensor_json, sensors.INGEST_SENSOR_JSON_SQL),
    ("sensor_footprint", sensors.sensor_footprint, sensors.SENSOR_FOOTPRINT_SQL),
    ("sensor_history", sensors.sensor_history, sensors.SENSOR_HISTORY_SQL),
    ("recent_sensor_readings", sensors.recent_sensor_readings, sensors.RECENT_SENSOR_READINGS_SQL),
    ("latest_sensor_snapshot", sensors.latest_sensor_snapshot, sensors.LATEST_SENSOR_SNAPSHOT_SQL),
    ("device_daily_profile", sensors.device_daily_profile, sensors.DEVICE_DAILY_PROFILE_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_small_scale(spark, small_dir, name, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd_dir, name, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
