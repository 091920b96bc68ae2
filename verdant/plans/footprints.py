"""Footprint calculator and travel questionnaire jobs over ``activities`` and ``trips``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdant.operators import community, footprint
from verdant.session import store_dir
from verdant.sources.tables import read_table

# Leading decimal after leading white space, as in the form rules.
_LEAD = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)'"


def _lead(col: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_extract({col}, {_LEAD}, 1), '') AS DOUBLE), 0.0)"


NORMALIZED_CTE = f"""
normalized AS (
  SELECT activity_id, member_id, period,
         {_lead('electricity')} AS electricity_kwh,
         {_lead('water')} / 1000.0 AS water_m3,
         {_lead('waste')} AS waste_kg,
         {_lead('transport')} AS transport_km,
         {_lead('gas')} AS gas_m3,
         transport_mode
  FROM activities
),
transport AS (
  SELECT activity_id, transport_mode, transport_km,
         CAST(CASE transport_mode WHEN 'Car' THEN 0.21 WHEN 'Bus' THEN 0.11 WHEN 'Train' THEN 0.05
                                  WHEN 'Bike' THEN 0.0 ELSE 0.21 END AS DOUBLE) AS factor
  FROM normalized
)"""

NORMALIZE_ACTIVITY_SQL = f"WITH {NORMALIZED_CTE}\nSELECT * FROM normalized"

TRANSPORT_EMISSIONS_SQL = f"""WITH {NORMALIZED_CTE}
SELECT activity_id, transport_mode, transport_km, factor, transport_km * factor AS transport_kg FROM transport"""

ACTIVITY_FOOTPRINT_SQL = f"""WITH {NORMALIZED_CTE}
SELECT n.activity_id, n.member_id, n.period, 0.82 * n.electricity_kwh AS electricity_kg,
       0.34 * n.water_m3 AS water_kg, 2.5 * n.waste_kg AS waste_kg, t.transport_km * t.factor AS transport_kg,
       2.0 * n.gas_m3 AS gas_kg,
       0.82 * n.electricity_kwh + 0.34 * n.water_m3 + 2.5 * n.waste_kg + t.transport_km * t.factor + 2.0 * n.gas_m3
         AS total_kg
FROM normalized n JOIN transport t USING (activity_id)"""

USAGE_SUGGESTIONS_SQL = f"""WITH {NORMALIZED_CTE},
cats AS (
  SELECT activity_id, 1 AS position, 'electricity' AS category, electricity_kwh AS quantity, 100.0 AS a, 300.0 AS b,
         NULL AS mode FROM normalized
  UNION ALL SELECT activity_id, 2, 'water', water_m3, 10.0, 30.0, NULL FROM normalized
  UNION ALL SELECT activity_id, 3, 'waste', waste_kg, 5.0, 20.0, NULL FROM normalized
  UNION ALL SELECT activity_id, 4, 'transport', transport_km, 50.0, 200.0, transport_mode FROM normalized
  UNION ALL SELECT activity_id, 5, 'gas', gas_m3, 10.0, 50.0, NULL FROM normalized
)
SELECT activity_id, CAST(position AS INTEGER) AS position, category, quantity, tier, category || '_' || tier AS code,
       CAST(mode AS VARCHAR) AS mode
FROM (SELECT *, CASE WHEN quantity < a THEN 'low' WHEN quantity <= b THEN 'medium' ELSE 'high' END AS tier FROM cats)"""

_COUNT = (
    "CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = '' THEN 0.0 "
    "WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)

TRAVEL_ADVICE_SQL = f"""
WITH t AS (
  SELECT trip_id, car_type, {_COUNT.format(c='persons_per_car')} AS ppc, {_COUNT.format(c='total_persons')} AS tp
  FROM trips
),
f AS (
  SELECT trip_id, 1 AS k, CASE WHEN car_type IN ('petrol', 'diesel') THEN 'fossil_fuel'
                               WHEN car_type = 'electric' THEN 'electric' END AS finding FROM t
  UNION ALL SELECT trip_id, 2, CASE WHEN ppc <= 4 AND tp <= 4 THEN 'carpool' END FROM t
  UNION ALL SELECT trip_id, 3, CASE WHEN ppc = 1 THEN 'solo' END FROM t
)
SELECT trip_id, CAST(row_number() OVER (PARTITION BY trip_id ORDER BY k) AS INTEGER) AS position, finding
FROM f WHERE finding IS NOT NULL"""


MEMBER_PERIOD_FOOTPRINT_SQL = f"""WITH {NORMALIZED_CTE},
fp AS (
  SELECT n.activity_id, n.member_id, n.period, 0.82 * n.electricity_kwh AS electricity_kg,
         0.34 * n.water_m3 AS water_kg, 2.5 * n.waste_kg AS waste_kg, t.transport_km * t.factor AS transport_kg,
         2.0 * n.gas_m3 AS gas_kg,
         0.82 * n.electricity_kwh + 0.34 * n.water_m3 + 2.5 * n.waste_kg + t.transport_km * t.factor + 2.0 * n.gas_m3
           AS total_kg,
         a.submitted_at
  FROM normalized n JOIN transport t USING (activity_id) JOIN activities a USING (activity_id)
  WHERE n.member_id IS NOT NULL AND n.period IS NOT NULL AND regexp_replace(n.period, '^\\s+|\\s+$', '', 'g') <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY member_id, period ORDER BY submitted_at DESC, activity_id DESC) AS r,
         count(*) OVER (PARTITION BY member_id, period) AS submissions
  FROM fp
),
latest AS (
  SELECT member_id, period, activity_id, submissions, electricity_kg, water_kg, waste_kg, transport_kg, gas_kg, total_kg
  FROM ranked WHERE r = 1
)"""

MEMBER_PERIOD_FOOTPRINT_LATEST_SQL = MEMBER_PERIOD_FOOTPRINT_SQL + "\nSELECT * FROM latest"

ORGANIZATION_FOOTPRINT_SUMMARY_SQL = MEMBER_PERIOD_FOOTPRINT_SQL + """
SELECT m.org_id, l.period, count(*) AS members, sum(l.total_kg) AS total_kg, avg(l.total_kg) AS mean_kg
FROM latest l JOIN members m USING (member_id)
GROUP BY m.org_id, l.period"""


SCORE_AT_SUBMISSION_SQL = f"""WITH footprints AS ({ACTIVITY_FOOTPRINT_SQL})
SELECT a.activity_id, a.member_id, a.submitted_at, f.total_kg,
       CASE WHEN m.member_id IS NOT NULL THEN count(e.event_id) END AS challenges,
       m.green_score + count(e.event_id) AS score, max(e.ts) AS last_challenge
FROM activities a JOIN footprints f USING (activity_id)
LEFT JOIN members m ON m.member_id = a.member_id
LEFT JOIN challenge_events e ON e.member_id = m.member_id AND e.ts <= a.submitted_at
GROUP BY a.activity_id, a.member_id, a.submitted_at, f.total_kg, m.member_id, m.green_score"""


MEMBER_MONTH_REPORT_SQL = MEMBER_PERIOD_FOOTPRINT_SQL + f""",
advice AS (
  SELECT activity_id, list(code ORDER BY position) AS high_use FROM ({USAGE_SUGGESTIONS_SQL}) WHERE tier = 'high' GROUP BY activity_id
),
months AS (
  SELECT l.*, m.org_id, CAST(l.period || '-01' AS DATE) AS month
  FROM latest l JOIN members m USING (member_id) WHERE regexp_full_match(l.period, '[0-9]{{4}}-(0[1-9]|1[0-2])')
),
claimed AS (
  SELECT member_id, CAST(date_trunc('month', timezone('UTC', ts)) AS DATE) AS month, count(*) AS challenges
  FROM challenge_events GROUP BY ALL
)
SELECT a.member_id, a.month, a.org_id, a.activity_id, a.total_kg,
       CASE greatest(a.electricity_kg, a.water_kg, a.waste_kg, a.transport_kg, a.gas_kg)
         WHEN a.electricity_kg THEN 'electricity' WHEN a.water_kg THEN 'water' WHEN a.waste_kg THEN 'waste'
         WHEN a.transport_kg THEN 'transport' ELSE 'gas' END AS top_source,
       (a.total_kg - b.total_kg) / nullif(b.total_kg, 0) * 100 AS change_pct,
       count(*) OVER (PARTITION BY a.org_id, a.month) AS peers,
       rank() OVER (PARTITION BY a.org_id, a.month ORDER BY round(a.total_kg, 6)) AS place,
       coalesce(h.high_use, []) AS high_use, coalesce(c.challenges, 0) AS challenges
FROM months a
LEFT JOIN months b ON b.member_id = a.member_id AND b.month = a.month - INTERVAL 1 MONTH
LEFT JOIN advice h ON h.activity_id = a.activity_id
LEFT JOIN claimed c ON c.member_id = a.member_id AND c.month = a.month"""


def normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return footprint.normalize_activity(read_table(spark, data_dir, "activities"))


def normalize_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculator submissions as monthly quantities."""
    return normalized(spark, data_dir)


def transport_emissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel emissions per submission."""
    return footprint.transport_emissions(normalized(spark, data_dir))


def activity_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprint per submission, published as the ``activity_footprint`` table and read back."""
    result = footprint.activity_footprint(normalized(spark, data_dir))
    path = store_dir(spark, data_dir, "activity_footprint") + "/footprints"
    result.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def usage_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage tiers and advice codes per submission."""
    return footprint.usage_suggestions(normalized(spark, data_dir))


def travel_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based findings per travel questionnaire."""
    return footprint.travel_advice(read_table(spark, data_dir, "trips"))


def member_period_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest calculator footprint per member and period."""
    activities = read_table(spark, data_dir, "activities")
    keep = ("submitted_at",)
    footprints = footprint.activity_footprint(footprint.normalize_activity(activities, keep), keep=keep)
    return footprint.member_period_footprint(footprints)


def organization_footprint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members reporting and their total and mean footprint per organization and period."""
    members = read_table(spark, data_dir, "members")
    return footprint.organization_footprint_summary(member_period_footprint(spark, data_dir), members)


def organization_green_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly footprint and challenge activity of every organization."""
    tables = [read_table(spark, data_dir, name) for name in ("organizations", "members")]
    return footprint.organization_green_report(
        *tables, member_period_footprint(spark, data_dir), read_table(spark, data_dir, "challenge_events")
    )


def score_at_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each footprint with the challenge score its member had at that moment."""
    keep = ("submitted_at",)
    normal = footprint.normalize_activity(read_table(spark, data_dir, "activities"), keep)
    members, events = (read_table(spark, data_dir, name) for name in ("members", "challenge_events"))
    return community.score_at_submission(footprint.activity_footprint(normal, keep=keep), members, events)


def member_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly letter to each member: footprint, change, place among colleagues, advice and challenges."""
    keep = ("submitted_at", "high_use")
    activities = read_table(spark, data_dir, "activities")
    normal = footprint.normalize_activity(activities, keep[:1]).withColumn("high_use", footprint.high_use_codes())
    latest = footprint.member_period_footprint(footprint.activity_footprint(normal, keep=keep), keep[1:])
    members, events = (read_table(spark, data_dir, name) for name in ("members", "challenge_events"))
    return footprint.member_month_report(members, latest, events)
