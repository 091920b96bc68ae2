"""Sensor jobs over the ``sensor_posts`` table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.functions import utc_date
from verdant.operators import sensors
from verdant.session import store_dir
from verdant.sources import sensor_posts
from verdant.sources.tables import read_table

# Posted bodies typed as in the job: objects only; numbers, blank or decimal strings per measure;
# timestamp absent/null/blank -> arrival, ISO text with Z or offset, or epoch milliseconds.
_MEASURES = sensor_posts.MEASURES
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_TRIM = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _measure_sql(name: str) -> tuple[str, str]:
    f = f"json_extract(body, '$.{name}')"
    t = f"json_type({f})"
    s = f"json_extract_string(body, '$.{name}')"
    trimmed = _TRIM.format(x=s)
    value = (
        f"CASE WHEN {f} IS NULL OR {t} = 'NULL' THEN NULL "
        f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST({s} AS DOUBLE) "
        f"WHEN {t} = 'VARCHAR' AND {trimmed} = '' THEN NULL "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({trimmed}, {_DEC}) THEN TRY_CAST({trimmed} AS DOUBLE) END"
    )
    bad = (
        f"NOT ({f} IS NULL OR {t} = 'NULL' OR {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"OR ({t} = 'VARCHAR' AND ({trimmed} = '' OR regexp_full_match({trimmed}, {_DEC}))))"
    )
    return value, bad


def _parsed_cte() -> str:
    cols, bads = [], []
    for m in _MEASURES:
        v, b = _measure_sql(m)
        cols.append(f"{v} AS {m}")
        bads.append(b)
    f = "json_extract(body, '$.timestamp')"
    t = f"json_type({f})"
    s = _TRIM.format(x="json_extract_string(body, '$.timestamp')")
    iso = "'\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,9})?)?(Z|[+-]\\d{2}:?\\d{2})'"
    ts = (
        f"CASE WHEN {f} IS NULL OR {t} = 'NULL' OR ({t} = 'VARCHAR' AND {s} = '') THEN received_at "
        f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT') "
        f"THEN make_timestamp(CAST(CAST(json_extract_string(body, '$.timestamp') AS DOUBLE) * 1000 AS BIGINT)) "
        f"WHEN {t} = 'VARCHAR' AND regexp_full_match({s}, {iso}) THEN TRY_CAST({s} AS TIMESTAMPTZ) END"
    )
    return f"""
checked AS (
  SELECT post_id, device_id, received_at, body,
         coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END, false) AS is_object
  FROM sensor_posts
),
objects AS (
  SELECT post_id, device_id, received_at, CASE WHEN is_object THEN body ELSE '{{}}' END AS body, is_object
  FROM checked
),
typed AS (
  SELECT post_id AS reading_id, device_id, {', '.join(cols)}, {ts} AS ts, received_at,
         CASE WHEN NOT is_object THEN 'bad_json'
              WHEN {' OR '.join(bads)} THEN 'bad_value'
              WHEN ({ts}) IS NULL THEN 'bad_timestamp' END AS reason
  FROM objects WHERE is_object
  UNION ALL
  SELECT post_id, device_id, {', '.join('NULL' for _ in _MEASURES)}, NULL, received_at, 'bad_json'
  FROM objects WHERE NOT is_object
),
readings AS (
  SELECT reading_id, device_id, {', '.join(_MEASURES)}, ts, received_at FROM typed WHERE reason IS NULL
),
indexed AS (
  SELECT *, 0.7 * (coalesce(air_quality, 0) + coalesce(weight, 0) + coalesce(energy, 0) + coalesce(flow_rate, 0))
         AS carbon_index
  FROM readings
)"""


_CTE = _parsed_cte()

INGEST_SENSOR_JSON_SQL = f"WITH {_CTE}\nSELECT * FROM readings"

SENSOR_FOOTPRINT_SQL = f"WITH {_CTE}\nSELECT reading_id, device_id, ts, carbon_index FROM indexed"

SENSOR_HISTORY_SQL = f"""WITH {_CTE}
SELECT row_number() OVER (ORDER BY ts DESC, reading_id DESC) AS seq, reading_id, device_id, ts FROM readings"""

RECENT_SENSOR_READINGS_SQL = f"""WITH {_CTE}
SELECT device_id, CAST(rank AS INTEGER) AS rank, reading_id, ts, temperature, humidity, air_quality, weight,
       carbon_index
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) AS rank FROM indexed)
WHERE rank <= 10"""

LATEST_SENSOR_SNAPSHOT_SQL = f"""WITH {_CTE}
SELECT device_id, reading_id, ts, temperature, humidity, air_quality, weight, carbon_index
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY ts DESC, reading_id DESC) AS r FROM indexed)
WHERE r = 1"""


DEVICE_DAILY_PROFILE_SQL = f"""WITH {_CTE}
SELECT device_id, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS readings,
       {', '.join(f"avg({m}) AS {m}_mean, max({m}) AS {m}_max" for m in _MEASURES)}
FROM readings GROUP BY ALL"""


SENSOR_OUTAGES_SQL = f"""WITH {_CTE},
spans AS (
  SELECT device_id, ts AS silent_from, lead(ts) OVER (PARTITION BY device_id ORDER BY ts) AS silent_until
  FROM readings WHERE device_id IS NOT NULL),
dated AS (
  SELECT *, date_diff('microsecond', silent_from,
                      coalesce(silent_until, (SELECT max(received_at) FROM sensor_posts))) / 86400e6 AS days FROM spans)
SELECT device_id, silent_from, silent_until, days FROM dated WHERE days > 7"""


def parsed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_posts.parse_sensor_posts(read_table(spark, data_dir, "sensor_posts"))


def accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensor_posts.accepted_posts(read_table(spark, data_dir, "sensor_posts"))


def ingest_sensor_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every accepted post, as held by the published readings table.

    Posts are parsed once (kept for the two outputs). Rejected posts are written
    with their reason. Accepted readings are appended to the readings table,
    partitioned by UTC arrival month; reading ids already held are skipped, so a
    rerun adds nothing. A post's arrival month never changes, so only the
    partitions of the arrival months in this load are read for that check.
    """
    target = store_dir(spark, data_dir, "ingest_sensor_json")
    parsed = parsed_posts(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    sensor_posts.rejected_posts(parsed).write.mode("overwrite").parquet(f"{target}/rejected_posts")
    month = F.date_format(utc_date(F.col("received_at")), "yyyy-MM")
    fresh = sensor_posts.accepted_readings(parsed).withColumn("received_month", month)
    try:
        held = spark.read.parquet(f"{target}/readings")
        months = fresh.select("received_month").distinct()
        held_ids = held.join(months, "received_month", "left_semi").select("reading_id", "received_month")
        fresh = fresh.join(held_ids, ["reading_id", "received_month"], "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    fresh.write.mode("append").partitionBy("received_month").parquet(f"{target}/readings")
    parsed.unpersist()
    table = spark.read.schema(fresh.schema).parquet(f"{target}/readings")
    return table.select(*sensor_posts.READING_COLUMNS)


def sensor_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carbon index per accepted reading."""
    return sensors.sensor_footprint(accepted(spark, data_dir))


def sensor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accepted readings numbered newest first."""
    return sensors.sensor_history(accepted(spark, data_dir))


def recent_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten newest readings per device."""
    return sensors.recent_sensor_readings(accepted(spark, data_dir))


def latest_sensor_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest reading per device."""
    return sensors.latest_sensor_snapshot(accepted(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct devices per UTC day."""
    return sensors.approx_active_devices(accepted(spark, data_dir))


def device_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and UTC day, reading count and mean and maximum of each measure."""
    return sensors.device_daily_profile(accepted(spark, data_dir))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices active in the week and month up to each day, answered from one stored summary a day."""
    target = store_dir(spark, data_dir, "rolling_active_devices") + "/day_sketches"
    sensors.day_sketches(accepted(spark, data_dir)).write.mode("overwrite").parquet(target)
    return sensors.rolling_active_devices(spark.read.parquet(target))
