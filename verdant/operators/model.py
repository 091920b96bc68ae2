"""The learned forecaster: per-meter z-scores, training samples, one pooled MLlib model.

Each meter has few months, so totals are standardised per meter (population
deviation) and one regression is fitted over all meters' samples: three
consecutive z-scores predict the next one. Fitting is MLlib's distributed
``LinearRegression``; scoring is a lazy ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_TRAINING_MONTHS = 6
SEQUENCE_LENGTH = 3
VALIDATION_SHARE = 0.2
MIN_SAMPLES_FOR_VALIDATION = 5
MODEL_METHOD = "ML model"
MODEL_CONFIDENCE, MODEL_JUMP_CONFIDENCE, JUMP_RATIO = 0.90, 0.70, 1.5
FEATURES = ["x1", "x2", "x3"]


def scaler(monthly: DataFrame) -> DataFrame:
    """Per meter ``mean`` and ``scale`` (population deviation, 1 when it is 0)."""
    sd = F.stddev_pop("total")
    return monthly.groupBy("meter_id").agg(
        F.avg("total").alias("mean"),
        F.when(sd == 0, F.lit(1.0)).otherwise(sd).alias("scale"),
    )


def standardize_monthly(monthly: DataFrame, stored_scaler: DataFrame | None = None) -> DataFrame:
    """Monthly totals with ``mean``, ``scale`` and ``z = (total - mean) / scale``.

    With ``stored_scaler`` the z-scores use that scaler (meters without one drop).
    """
    if stored_scaler is None:
        p = Window.partitionBy("meter_id")
        sd = F.stddev_pop("total").over(p)
        scaled = monthly.withColumns(
            {"mean": F.avg("total").over(p), "scale": F.when(sd == 0, F.lit(1.0)).otherwise(sd)}
        )
    else:
        scaled = monthly.join(stored_scaler.select("meter_id", "mean", "scale"), "meter_id")
    return scaled.select(
        "meter_id",
        "month_start",
        "total",
        "mean",
        "scale",
        ((F.col("total") - F.col("mean")) / F.col("scale")).alias("z"),
    )


def training_sequences(standard: DataFrame) -> DataFrame:
    """Samples: the z-scores of three earlier observed months (x1 oldest) and the label."""
    w = Window.partitionBy("meter_id").orderBy("month_start")
    return (
        standard.select(
            "meter_id",
            "month_start",
            F.lag("z", 3).over(w).alias("x1"),
            F.lag("z", 2).over(w).alias("x2"),
            F.lag("z", 1).over(w).alias("x3"),
            F.col("z").alias("label"),
        )
        .where(F.col("x1").isNotNull())
    )


def latest_sequence(standard: DataFrame) -> DataFrame:
    """The last three z-scores per meter, oldest first, left-padded with the latest one."""
    w = Window.partitionBy("meter_id").orderBy("month_start")
    latest = Window.partitionBy("meter_id").orderBy(F.col("month_start").desc())
    return (
        standard.select(
            "meter_id",
            F.col("month_start").alias("last_month"),
            F.coalesce(F.lag("z", 2).over(w), F.col("z")).alias("s1"),
            F.coalesce(F.lag("z", 1).over(w), F.col("z")).alias("s2"),
            F.col("z").alias("s3"),
            F.row_number().over(latest).alias("_r"),
        )
        .where(F.col("_r") == 1)
        .drop("_r")
    )


def training_split(samples: DataFrame) -> DataFrame:
    """First floor(0.8 n) samples of a meter train, the rest validate; all train when n <= 5."""
    w = Window.partitionBy("meter_id").orderBy("month_start")
    n = F.count(F.lit(1)).over(Window.partitionBy("meter_id"))
    r = F.row_number().over(w)
    split = F.when(
        (n <= MIN_SAMPLES_FOR_VALIDATION) | (r <= F.floor(n * (1 - VALIDATION_SHARE))), F.lit("train")
    ).otherwise(F.lit("validation"))
    return samples.select("meter_id", "month_start", split.alias("split"))


def eligible_samples(monthly: DataFrame) -> DataFrame:
    """Training samples with their split, for meters with enough months to train."""
    months = monthly.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_months"))
    eligible = monthly.join(
        months.where(F.col("_months") >= MIN_TRAINING_MONTHS).select("meter_id"), "meter_id"
    )
    samples = training_sequences(standardize_monthly(eligible))
    return samples.join(training_split(samples), ["meter_id", "month_start"])


def fit_forecaster(train: DataFrame) -> PipelineModel:
    """Fit the regression of ``label`` on ``x1, x2, x3`` (squared error)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="label", predictionCol="prediction"),
        ]
    )
    return pipeline.fit(train)


def fit_report(model: PipelineModel | None, samples: DataFrame) -> DataFrame:
    """One row: series, sample counts by split, and MSE/MAE of ``model`` on them."""
    scored = samples if model is None else model.transform(samples)
    err = F.col("prediction") - F.col("label")
    train = F.col("split") == "train"
    no_model = F.lit(None).cast("double")
    return scored.agg(
        F.count_distinct("meter_id").alias("series"),
        F.count(F.lit(1)).alias("samples"),
        F.count_if(train).alias("train_samples"),
        F.count_if(~train).alias("validation_samples"),
        (no_model if model is None else F.avg(F.when(train, err * err))).alias("train_mse"),
        (no_model if model is None else F.avg(F.when(~train, err * err))).alias("validation_mse"),
        (no_model if model is None else F.avg(F.when(~train, F.abs(err)))).alias("validation_mae"),
    )


def holdout_mse(model: PipelineModel, samples: DataFrame) -> DataFrame:
    """Mean squared error of ``model`` on the validation samples (one row, ``mse``)."""
    scored = model.transform(samples.where(F.col("split") == "validation"))
    err = F.col("prediction") - F.col("label")
    return scored.agg(F.avg(err * err).alias("mse"))


def model_forecast(monthly: DataFrame, model: PipelineModel, stored_scaler: DataFrame) -> DataFrame:
    """Next-month forecast from the stored model and scaler; confidence drops on large jumps."""
    months = monthly.groupBy("meter_id").agg(
        F.count(F.lit(1)).alias("_months"),
        F.max_by("total", "month_start").alias("last"),
    )
    seq = latest_sequence(standardize_monthly(monthly, stored_scaler))
    features = seq.select("meter_id", "last_month", F.col("s1").alias("x1"), F.col("s2").alias("x2"),
                          F.col("s3").alias("x3"))
    scored = model.transform(features).join(stored_scaler, "meter_id").join(months, "meter_id")
    value = F.col("prediction") * F.col("scale") + F.col("mean")
    jump = F.abs(F.col("value") - F.col("last")) > F.lit(JUMP_RATIO) * F.col("last")
    return (
        scored.where(F.col("_months") >= 2)
        .withColumn("value", value)
        .select(
            "meter_id",
            F.add_months("last_month", 1).alias("target_month"),
            "last",
            "value",
            F.when(jump, F.lit(MODEL_JUMP_CONFIDENCE)).otherwise(F.lit(MODEL_CONFIDENCE)).alias("confidence"),
            F.lit(MODEL_METHOD).alias("method"),
        )
    )


SECOND_MONTH_MODEL_CONFIDENCE_FACTOR = 0.85


def model_forecasts(monthly: DataFrame, model: PipelineModel, stored_scaler: DataFrame) -> DataFrame:
    """Both horizons from the model: the next month, then the month after from the history with it appended.

    Columns as ``forecast.forecasts``: meter_id, horizon, target_month, value,
    last, confidence, method. The second month's confidence is the model rule
    applied to it, times 0.85.
    """
    first = model_forecast(monthly, model, stored_scaler)
    appended = monthly.select("meter_id", "month_start", "total").unionByName(
        first.select("meter_id", F.col("target_month").alias("month_start"), F.col("value").alias("total"))
    )
    second = model_forecast(appended, model, stored_scaler)
    h1 = first.select(
        "meter_id", F.lit(1).alias("horizon"), "target_month", "value", "last", "confidence", "method"
    )
    h2 = second.select(
        "meter_id",
        F.lit(2).alias("horizon"),
        "target_month",
        "value",
        "last",
        (F.col("confidence") * F.lit(SECOND_MONTH_MODEL_CONFIDENCE_FACTOR)).alias("confidence"),
        "method",
    )
    return h1.unionByName(h2)


def blended_forecasts(statistical: DataFrame, learned: DataFrame) -> DataFrame:
    """Per meter and horizon, the model's forecast where there is one, else the statistical one.

    Only meters and horizons the statistical path serves (2+ months for the next
    month, 3+ for the month after) are kept.
    """
    keys = ["meter_id", "horizon"]
    m = learned.select(*keys, *[F.col(c).alias(f"_m_{c}") for c in ["target_month", "value", "last", "confidence", "method"]])
    joined = statistical.join(m, keys, "left")
    use_model = F.col("_m_value").isNotNull()
    return joined.select(
        *keys,
        F.when(use_model, F.col("_m_target_month")).otherwise(F.col("target_month")).alias("target_month"),
        F.when(use_model, F.col("_m_value")).otherwise(F.col("value")).alias("value"),
        F.when(use_model, F.col("_m_last")).otherwise(F.col("last")).alias("last"),
        F.when(use_model, F.col("_m_confidence")).otherwise(F.col("confidence")).alias("confidence"),
        F.when(use_model, F.col("_m_method")).otherwise(F.col("method")).alias("method"),
    )
