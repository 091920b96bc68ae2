"""Typed sensor readings from posted JSON bodies.

Bodies are parsed once with ``from_json`` against a fixed schema. Measures are
read as text: Spark's JSON reader gives a number its literal text and any other
value (boolean, object, array) its JSON text, so one rule covers them all: null
or absent gives null, blank text gives null, a decimal gives its value, and
anything else rejects the post. Only ``timestamp`` keeps its JSON type (as a
``variant``), because a number there means epoch milliseconds while text must be
ISO-8601 with ``Z`` or an offset. A missing timestamp defaults to the arrival time.
Bodies that are not strict JSON objects (single quotes and ``NaN`` are none) give no struct and
are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.functions import select_where, strip_ws
from verdant.functions.text import FULL_DECIMAL_PATTERN

MEASURES = [
    "temperature",
    "humidity",
    "air_quality",
    "weight",
    "voltage",
    "current",
    "power",
    "energy",
    "flow_rate",
]

READING_COLUMNS = ["reading_id", "device_id", *MEASURES, "ts", "received_at"]

_NUMERIC_KIND = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)$"
MAX_MILLIS = 253_402_300_800_000  # the year 10000; larger numbers are no epoch milliseconds
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
BODY_SCHEMA = ", ".join([f"{m}: string" for m in MEASURES] + ["timestamp: variant"])


def _timestamp(field: Column, unread: Column, received_at: Column) -> tuple[Column, Column]:
    """(ts, bad) of the timestamp field, kept as a variant; ``unread`` where the body has one that no variant holds."""
    absent = (field.isNull() & ~unread) | F.is_variant_null(field)
    kind = F.schema_of_variant(field)
    text = F.try_variant_get(field, "$", "string")
    is_number = kind.rlike(_NUMERIC_KIND)
    is_text = kind == "STRING"
    trimmed = strip_ws(text)
    iso = F.when(is_text & trimmed.rlike(_ISO_INSTANT), trimmed.try_cast("timestamp"))
    millis = F.try_variant_get(field, "$", "double")
    ts = (
        F.when(absent | (is_text & (trimmed == "")), received_at)
        .when(is_number & (F.abs(millis) < MAX_MILLIS), F.timestamp_micros((millis * 1000).try_cast("long")))
        .otherwise(iso)
    )
    return ts, ts.isNull()


def _typed_columns(posts: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Posts typed in stages, and the final columns to select from the last stage.

    Each stage is its own projection: every measure is trimmed once, tested
    against the decimal pattern once and cast once. (Written as one nested
    expression, the same trims and pattern tests repeat inside conditional
    branches, which subexpression elimination does not share: about 4x slower.)
    """
    # Inside brackets a body with anything before or after its object is no longer one element.
    listed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{BODY_SCHEMA}>>", STRICT_JSON)
    parsed = F.when(F.size(listed) == 1, listed[0])
    keys = ["post_id", "device_id", "received_at"]
    # An object with a repeated key is no variant: it reads as null, though the field is there.
    has_timestamp = F.contains("body", F.lit("timestamp")) & F.get_json_object("body", "$.timestamp").isNotNull()
    stage = posts.select(*keys, "body", parsed.alias("_j"))
    stage = stage.select(
        *keys,
        F.col("_j").isNotNull().alias("_object"),
        F.col("_j.timestamp").alias("_ts"),
        F.when(F.col("_j.timestamp").isNull(), has_timestamp).otherwise(False).alias("_unread"),
        *[strip_ws(F.col(f"_j.{m}")).alias(f"_t_{m}") for m in MEASURES],
    )
    stage = stage.select(
        *keys, "_object", "_ts", "_unread",
        *[F.col(f"_t_{m}") for m in MEASURES],
        *[F.col(f"_t_{m}").rlike(FULL_DECIMAL_PATTERN).alias(f"_ok_{m}") for m in MEASURES],
    )
    bad_value = F.lit(False)
    for m in MEASURES:
        bad_value = bad_value | (F.col(f"_t_{m}").isNotNull() & (F.col(f"_t_{m}") != "") & ~F.col(f"_ok_{m}"))
    ts, bad_ts = _timestamp(F.col("_ts"), F.col("_unread"), F.col("received_at"))
    stage = stage.select(
        *keys, "_object", bad_value.alias("_bad_value"), ts.alias("_time"),
        *[F.when(F.col(f"_ok_{m}"), F.col(f"_t_{m}").try_cast("double")).alias(f"_v_{m}") for m in MEASURES],
    )
    reason = (
        F.when(~F.col("_object"), F.lit("bad_json"))
        .when(F.col("_bad_value"), F.lit("bad_value"))
        .when(F.col("_time").isNull(), F.lit("bad_timestamp"))
    )
    finite = {m: F.when(F.abs(F.col(f"_v_{m}")) < F.lit(float("inf")), F.col(f"_v_{m}")) for m in MEASURES}
    return stage, [
        F.col("post_id").alias("reading_id"),
        F.col("device_id"),
        *[finite[m].alias(m) for m in MEASURES],
        F.col("_time").alias("ts"),
        F.col("received_at"),
        reason.alias("reason"),
    ]


def parse_sensor_posts(posts: DataFrame) -> DataFrame:
    """All posts with typed readings plus ``reason`` (null when the post is accepted)."""
    with_body, columns = _typed_columns(posts)
    return with_body.select(*columns)


def accepted_readings(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*READING_COLUMNS)


def rejected_posts(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(F.col("reading_id").alias("post_id"), "reason")


def accepted_posts(posts: DataFrame) -> DataFrame:
    """Typed readings of accepted posts, each body parsed once.

    The row filter reads the finished columns through ``select_where``, so neither
    the staged typing nor the reason is recomputed by a pushed-down filter.
    """
    parsed = parse_sensor_posts(posts)
    kept = select_where(parsed, [F.col(c) for c in parsed.columns], F.col("reason").isNull())
    return kept.select(*READING_COLUMNS)
