"""Publishing jobs: hourly forecast CSV files and the end-to-end forecast export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import forecast
from verdant.plans.meters import forecast_inputs, monthly
from verdant.plans.models import month_forecasts
from verdant.session import store_dir

CSV_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
FILE_KEYS = ["meter_id", "horizon", "target_month"]


def _hourly_with_month(daily_meta: DataFrame) -> DataFrame:
    hourly = forecast.hourly_forecast(daily_meta)
    return hourly.withColumn("target_month", F.trunc(F.to_date("ts"), "month"))


def write_hourly_csv(hourly: DataFrame, path: str) -> None:
    """One CSV per meter, horizon and target month with header ``Datetime,AWU_kiloliters``.

    Rows are clustered by file key (at most 744 per file) and sorted by time inside
    each file. Dynamic partition overwrite replaces only the files of the months
    written now; files of other months stay.
    """
    rows = hourly.select(
        *FILE_KEYS,
        F.date_format("ts", CSV_TIME_FORMAT).alias("Datetime"),
        F.col("value").alias("AWU_kiloliters"),
    )
    (
        rows.repartition(*FILE_KEYS)
        .sortWithinPartitions(*FILE_KEYS, "Datetime")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .partitionBy(*FILE_KEYS)
        .csv(path)
    )


def read_hourly_csv(spark: SparkSession, path: str) -> DataFrame:
    """The published forecast files read back, with their file keys."""
    back = spark.read.option("header", True).schema(
        "Datetime string, AWU_kiloliters double, meter_id bigint, horizon int, target_month date"
    ).csv(path)
    return back.select("meter_id", "horizon", "target_month", "Datetime", "AWU_kiloliters")


def write_forecast_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly forecasts of both horizons written as CSV files, returned as read back."""
    path = store_dir(spark, data_dir, "write_forecast_csv") + "/hourly"
    m, factors = forecast_inputs(spark, data_dir)
    daily = forecast.spread_daily(forecast.forecasts(m), factors).checkpoint()
    write_hourly_csv(_hourly_with_month(daily), path)
    written = daily.select(*FILE_KEYS).distinct()  # files of earlier runs stay in the folder
    return read_hourly_csv(spark, path).join(written, FILE_KEYS, "left_semi")


def publish_forecasts(monthly: DataFrame, fc: DataFrame, factors: DataFrame, target: str) -> DataFrame:
    """Spread monthly forecasts over days and hours and publish them; returns ``forecast_summary``.

    Published below ``target``: hourly CSV files, the daily forecasts, and the meters
    whose history is too short for one or both months.
    """
    daily = forecast.spread_daily(fc, factors).checkpoint()
    write_hourly_csv(_hourly_with_month(daily), f"{target}/hourly")
    daily.select("meter_id", "horizon", "target_month", "date", "value").write.mode("overwrite").parquet(
        f"{target}/daily"
    )
    skipped = forecast.history_eligibility(monthly).where(~F.col("month_after_next_ok")).select(
        "meter_id",
        "months",
        F.when(~F.col("next_month_ok"), F.lit("fewer than 2 months"))
        .otherwise(F.lit("fewer than 3 months: no second month"))
        .alias("reason"),
    )
    skipped.write.mode("overwrite").parquet(f"{target}/skipped_meters")
    return forecast.forecast_summary(daily)


def hourly_forecast_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistical forecasts of each meter's next two months, published by day and hour.

    Returns the monthly summary joined with the forecast band.
    """
    m, factors = forecast_inputs(spark, data_dir)
    fc = forecast.forecasts(m)
    summary = publish_forecasts(m, fc, factors, store_dir(spark, data_dir, "hourly_forecast_export"))
    band = forecast.forecast_band(fc).select("meter_id", "horizon", "value", "lower", "upper")
    return summary.join(band, ["meter_id", "horizon"]).select(
        "meter_id", "horizon", "target_month", "total", "daily_avg", "days", "hours",
        "confidence", "method", "value", "lower", "upper",
    )


def model_hourly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts of each meter's next two months by the trained model, published by day and hour.

    Meters the model does not serve get statistical forecasts. Returns each month's forecast
    with the summary of its days.
    """
    m, factors = forecast_inputs(spark, data_dir)
    fc = month_forecasts(spark, data_dir, m).checkpoint()
    summary = publish_forecasts(m, fc, factors, store_dir(spark, data_dir, "model_hourly_export"))
    return summary.join(fc.select("meter_id", "horizon", "value"), ["meter_id", "horizon"]).select(
        "meter_id", "horizon", "target_month", "value", "confidence", "method", "total", "daily_avg", "days", "hours"
    )


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the statistical forecasts were off over each meter's history; every tested forecast is published."""
    path = store_dir(spark, data_dir, "forecast_backtest") + "/tested"
    tested = forecast.backtest_forecasts(monthly(spark, data_dir))
    tested.write.mode("overwrite").parquet(path)
    return forecast.backtest_summary(spark.read.schema(tested.schema).parquet(path))
