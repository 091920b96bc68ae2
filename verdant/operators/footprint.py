"""Carbon footprints of calculator submissions and rule-based advice.

Submissions arrive as form text. Each quantity becomes its leading number (0 when
there is none), water is converted from litres to cubic metres, and fixed
emission factors turn the five monthly quantities into kg CO2. All steps are
per-row column expressions, so they run inside one code-generated stage with no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdant.functions import decimal_or_null, leading_number, strip_ws, utc_date
from verdant.operators.ranking import sequence_number

# Emission factors in kg CO2 per unit: electricity per kWh, water per m3, waste
# per kg, gas per m3; transport per km by exact, case-sensitive mode name, with
# 0.21 for any other mode.
ELECTRICITY_KG_PER_KWH = 0.82
WATER_KG_PER_M3 = 0.34
WASTE_KG_PER_KG = 2.5
GAS_KG_PER_M3 = 2.0
TRANSPORT_KG_PER_KM = {"Car": 0.21, "Bus": 0.11, "Train": 0.05, "Bike": 0.0}
DEFAULT_TRANSPORT_KG_PER_KM = 0.21
LITRES_PER_M3 = 1000.0

# Usage tiers per category, in report order: (category, quantity column, low
# bound a, high bound b). Low if quantity < a, medium if quantity <= b, else high.
USAGE_TIERS = [
    ("electricity", "electricity_kwh", 100.0, 300.0),
    ("water", "water_m3", 10.0, 30.0),
    ("waste", "waste_kg", 5.0, 20.0),
    ("transport", "transport_km", 50.0, 200.0),
    ("gas", "gas_m3", 10.0, 50.0),
]


def normalize_activity(activities: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Form text to monthly quantities: leading numbers or 0; water litres to m3.

    Columns named in ``keep`` (such as ``submitted_at``) are carried along.
    """
    return activities.select(
        *keep,
        "activity_id",
        "member_id",
        "period",
        leading_number(F.col("electricity")).alias("electricity_kwh"),
        (leading_number(F.col("water")) / F.lit(LITRES_PER_M3)).alias("water_m3"),
        leading_number(F.col("waste")).alias("waste_kg"),
        leading_number(F.col("transport")).alias("transport_km"),
        leading_number(F.col("gas")).alias("gas_m3"),
        "transport_mode",
    )


def transport_factor(mode: Column, factors: dict[str, float] | None = None) -> Column:
    """kg CO2 per km for an exact mode name; unknown, padded or null modes get the default."""
    table = TRANSPORT_KG_PER_KM if factors is None else factors
    lookup = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(lookup, mode), F.lit(DEFAULT_TRANSPORT_KG_PER_KM))


def _mode_factor(factors: dict[str, float] | None) -> Column:
    return F.when(F.col("transport_mode").isNull(), F.lit(DEFAULT_TRANSPORT_KG_PER_KM)).otherwise(
        transport_factor(F.col("transport_mode"), factors)
    )


def transport_emissions(normalized: DataFrame, factors: dict[str, float] | None = None) -> DataFrame:
    """Travel emissions per submission: distance times the mode factor."""
    factor = _mode_factor(factors)
    return normalized.select(
        "activity_id",
        "transport_mode",
        "transport_km",
        factor.alias("factor"),
        (F.col("transport_km") * factor).alias("transport_kg"),
    )


def activity_footprint(
    normalized: DataFrame, factors: dict[str, float] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """kg CO2 per submission with its five parts and their sum (columns in ``keep`` carried along)."""
    parts = normalized.select(
        *keep,
        "activity_id",
        "member_id",
        "period",
        (F.lit(ELECTRICITY_KG_PER_KWH) * F.col("electricity_kwh")).alias("electricity_kg"),
        (F.lit(WATER_KG_PER_M3) * F.col("water_m3")).alias("water_kg"),
        (F.lit(WASTE_KG_PER_KG) * F.col("waste_kg")).alias("waste_kg"),
        (F.col("transport_km") * _mode_factor(factors)).alias("transport_kg"),
        (F.lit(GAS_KG_PER_M3) * F.col("gas_m3")).alias("gas_kg"),
    )
    total = F.col("electricity_kg") + F.col("water_kg") + F.col("waste_kg") + F.col("transport_kg") + F.col("gas_kg")
    return parts.withColumn("total_kg", total)


def usage_suggestions(normalized: DataFrame) -> DataFrame:
    """Five rows per submission: a low, medium or high tier per category, with an advice code."""
    rows = []
    for position, (category, column, low, high) in enumerate(USAGE_TIERS, start=1):
        q = F.col(column)
        tier = F.when(q < low, F.lit("low")).when(q <= high, F.lit("medium")).otherwise(F.lit("high"))
        mode = F.col("transport_mode") if category == "transport" else F.lit(None).cast("string")
        rows.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(category).alias("category"),
                q.alias("quantity"),
                tier.alias("tier"),
                F.concat(F.lit(category + "_"), tier).alias("code"),
                mode.alias("mode"),
            )
        )
    return normalized.select("activity_id", F.inline(F.array(*rows)))


def _count(c: Column) -> Column:
    """A questionnaire count: blank text is 0, a decimal is its value, anything else null."""
    return F.when(strip_ws(c) == "", F.lit(0.0)).otherwise(decimal_or_null(c))


def travel_advice(trips: DataFrame) -> DataFrame:
    """Up to three findings per trip, in order: fuel type, carpooling, solo travel."""
    car = F.col("car_type")
    per_car = _count(F.col("persons_per_car"))
    persons = _count(F.col("total_persons"))
    findings = F.array_compact(
        F.array(
            F.when(car.isin("petrol", "diesel"), F.lit("fossil_fuel")).when(car == "electric", F.lit("electric")),
            F.when((per_car <= 4) & (persons <= 4), F.lit("carpool")),
            F.when(per_car == 1, F.lit("solo")),
        )
    )
    return trips.select("trip_id", F.posexplode(findings).alias("_pos", "finding")).select(
        "trip_id", (F.col("_pos") + 1).cast("int").alias("position"), "finding"
    )


def high_use_codes() -> Column:
    """The codes of ``usage_suggestions`` with tier ``high``, by position, from the columns of ``normalize_activity``."""
    codes = [F.when(F.col(column) > high, F.lit(f"{category}_high")) for category, column, _, high in USAGE_TIERS]
    return F.array_compact(F.array(*codes))


def member_period_footprint(footprints: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per member and period, the footprint of the latest submission (resubmissions replace earlier ones).

    ``footprints`` is ``activity_footprint`` output carrying ``submitted_at``.
    Rows without a member or with a blank period are left out. The latest is the one submitted last, ties to the higher
    activity id; ``max_by`` keeps it with a partial aggregate, so a member with
    very many submissions does not overload one task. Columns in ``keep`` come from the same submission.
    """
    parts = ["electricity_kg", "water_kg", "waste_kg", "transport_kg", "gas_kg", "total_kg", *keep]
    rows = footprints.where(
        F.col("member_id").isNotNull() & F.col("period").isNotNull() & (strip_ws(F.col("period")) != "")
    )
    latest = F.max_by(F.struct("activity_id", *parts), F.struct("submitted_at", "activity_id"))
    return (
        rows.groupBy("member_id", "period")
        .agg(latest.alias("_latest"), F.count(F.lit(1)).alias("submissions"))
        .select("member_id", "period", "submissions", "_latest.*")
        .select("member_id", "period", "activity_id", "submissions", *parts)
    )


def organization_footprint_summary(member_periods: DataFrame, members: DataFrame) -> DataFrame:
    """Per organization and period: members reporting, total and mean kg CO2 of their latest submissions.

    Members whose organization is unknown (no stored member row) are left out.
    """
    joined = member_periods.join(members.select("member_id", "org_id"), "member_id")
    return joined.groupBy("org_id", "period").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum("total_kg").alias("total_kg"),
        F.avg("total_kg").alias("mean_kg"),
    )


SOURCES = ["electricity", "water", "waste", "transport", "gas"]


def _with_month(member_periods: DataFrame) -> DataFrame:
    """Rows whose period is exactly ``yyyy-MM``, with the first day of that month."""
    month = F.concat("period", F.lit("-01")).try_cast("date")
    return member_periods.where(F.col("period").rlike(r"^[0-9]{4}-(0[1-9]|1[0-2])\z")).withColumn("month", month)


def _top_source() -> Column:
    """The largest of the five parts; ties go to the first of ``SOURCES``."""
    largest = F.greatest(*[F.col(f"{s}_kg") for s in SOURCES])
    return F.coalesce(*[F.when(F.col(f"{s}_kg") == largest, F.lit(s)) for s in SOURCES])


def organization_green_report(
    organizations: DataFrame, members: DataFrame, member_periods: DataFrame, events: DataFrame
) -> DataFrame:
    """Per organization and month: footprint by source, its largest source, change from the month before, and challenges.

    ``member_periods`` is ``member_period_footprint``; periods other than ``yyyy-MM`` are left out.
    Events are counted per member and month before they meet the roster, so a very busy
    member is one row in the join. Ties for the largest source go to the first of ``SOURCES``.
    """
    staff = members.select("member_id", "org_id").join(organizations.select("org_id"), "org_id", "left_semi")
    kg = [f"{s}_kg" for s in SOURCES] + ["total_kg"]
    footprints = _with_month(member_periods).join(staff, "member_id").groupBy("org_id", "month").agg(
        F.count(F.lit(1)).alias("reporting_members"), *[F.sum(c).alias(c) for c in kg]
    )
    claimed = events.groupBy("member_id", F.trunc(utc_date(F.col("ts")), "month").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    challenges = claimed.join(staff, "member_id").groupBy("org_id", "month").agg(
        F.count(F.lit(1)).alias("active_members"), F.sum("n").alias("challenges")
    )
    counts = ["reporting_members", "active_members", "challenges"]
    joined = footprints.join(challenges, ["org_id", "month"], "full").fillna(0, [*counts, *kg])
    anyone = F.col("reporting_members") > 0
    before = F.lag(F.struct("month", "total_kg", anyone.alias("anyone"))).over(Window.partitionBy("org_id").orderBy("month"))
    known = anyone & F.col("_b.anyone") & (F.col("_b.month") == F.add_months("month", -1)) & (F.col("_b.total_kg") != 0)
    change = (F.col("total_kg") - F.col("_b.total_kg")) / F.nullif(F.col("_b.total_kg"), F.lit(0.0)) * 100
    return joined.withColumn("_b", before).select(
        "org_id", "month", "reporting_members", *kg,
        F.when(anyone, _top_source()).alias("top_source"), F.when(known, change).alias("change_pct"), "active_members", "challenges",
    )


def member_month_report(members: DataFrame, member_periods: DataFrame, events: DataFrame) -> DataFrame:
    """Per stored member and month: footprint, largest source, change, place among colleagues, advice and challenges.

    ``member_periods`` is ``member_period_footprint`` with ``high_use``. ``place`` is 1 plus the number
    of colleagues with a smaller footprint, compared to six decimals. Colleagues are numbered over many
    tasks, so that one organization may hold most members; equal footprints share the first number.
    """
    rows = _with_month(member_periods).join(members.select("member_id", "org_id"), "member_id")
    before = F.lag(F.struct("month", "total_kg")).over(Window.partitionBy("member_id").orderBy("month"))
    adjacent = F.col("_b.month") == F.add_months("month", -1)
    change = (F.col("total_kg") - F.col("_b.total_kg")) / F.nullif(F.col("_b.total_kg"), F.lit(0.0)) * 100
    rows = rows.withColumn("_b", before).select(
        "member_id", "month", "org_id", "activity_id", "total_kg", _top_source().alias("top_source"),
        F.when(adjacent, change).alias("change_pct"), "high_use", F.round("total_kg", 6).alias("_kg"),
    )
    placed = sequence_number(rows, [F.col("_kg").asc()], ["org_id", "month"], name="_seq", size="peers")
    first = placed.groupBy("org_id", "month", "_kg").agg(F.min("_seq").alias("place"))
    claimed = events.groupBy("member_id", F.trunc(utc_date(F.col("ts")), "month").alias("month")).agg(F.count(F.lit(1)).alias("challenges"))
    return (
        placed.join(first, ["org_id", "month", "_kg"])
        .join(claimed, ["member_id", "month"], "left")
        .select(
            "member_id", "month", "org_id", "activity_id", "total_kg", "top_source", "change_pct", "peers", "place", "high_use",
            F.coalesce("challenges", F.lit(0)).alias("challenges"),
        )
    )
