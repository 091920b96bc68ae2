"""Model jobs: standardisation views, training, retraining and model forecasts.

The fitted pipeline and the per-meter scaler are published under the job store
of the input folder: ``<store>/forecaster/model`` (an MLlib ``PipelineModel``) and
``<store>/forecaster/scaler`` (Parquet: ``meter_id, mean, scale``).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.operators import forecast, model
from verdant.plans.meters import monthly, monthly_once
from verdant.session import store_dir

HOLDOUT_CUTOFF = "2024-07-01"  # the first day of a month
FORECAST_COLUMNS = ["meter_id", "horizon", "target_month", "value", "last", "confidence", "method"]
MODEL_FORECAST_SCHEMA = (
    "meter_id bigint, target_month date, last double, value double, confidence double, method string"
)


def _paths(spark: SparkSession, data_dir: str) -> dict[str, str]:
    base = store_dir(spark, data_dir, "forecaster")
    return {"model": f"{base}/model", "scaler": f"{base}/scaler", "metrics": f"{base}/retrain_metrics"}


def standardize_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per meter z-scores of monthly totals with the scaler to invert them."""
    return model.standardize_monthly(monthly(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three consecutive z-scores and the next one, per meter."""
    return model.training_sequences(model.standardize_monthly(monthly(spark, data_dir)))


def latest_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last three z-scores per meter, left-padded with the latest."""
    return model.latest_sequence(model.standardize_monthly(monthly(spark, data_dir)))


def training_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or validation per training sample, by time order."""
    return model.training_split(training_sequences(spark, data_dir))


def _fit(samples: DataFrame) -> PipelineModel | None:
    train = samples.where(F.col("split") == "train")
    if train.isEmpty():
        return None
    return model.fit_forecaster(train)


def _eligible_scaler(m: DataFrame) -> DataFrame:
    months = m.groupBy("meter_id").agg(F.count(F.lit(1)).alias("_months"))
    eligible = m.join(months.where(F.col("_months") >= model.MIN_TRAINING_MONTHS).select("meter_id"), "meter_id")
    return model.scaler(eligible)


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model over all meters with 6+ months; publish model and scaler; report the fit."""
    paths = _paths(spark, data_dir)
    m = monthly_once(spark, data_dir)
    samples = model.eligible_samples(m).checkpoint()
    fitted = _fit(samples)
    if fitted is not None:
        fitted.write().overwrite().save(paths["model"])
    _eligible_scaler(m).write.mode("overwrite").parquet(paths["scaler"])
    return model.fit_report(fitted, samples)


def retrain_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit on all readings, replace model and scaler, and compare with a model fitted before the cutoff.

    Both models are scored on the validation samples of all data; their losses,
    with the month and sample counts, are published in ``retrain_metrics``.
    """
    paths = _paths(spark, data_dir)
    m_all = monthly_once(spark, data_dir)
    m_old = m_all.where(F.col("month_start") < F.lit(HOLDOUT_CUTOFF).cast("date"))
    samples_all = model.eligible_samples(m_all).checkpoint()
    samples_old = model.eligible_samples(m_old).checkpoint()
    old_model, new_model = _fit(samples_old), _fit(samples_all)

    def loss(fitted):
        return None if fitted is None else model.holdout_mse(fitted, samples_all).first()["mse"]

    new_scaler = _eligible_scaler(m_all)
    counts = samples_all.agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(F.col("split") == "validation").alias("validation_samples"),
    ).first()
    metrics = spark.createDataFrame(
        [(m_all.count(), counts["samples"], counts["validation_samples"], loss(old_model), loss(new_model))],
        "months bigint, samples bigint, validation_samples bigint, old_mse double, new_mse double",
    )
    metrics.write.mode("overwrite").parquet(paths["metrics"])
    if new_model is not None:
        new_model.write().overwrite().save(paths["model"])
    new_scaler.write.mode("overwrite").parquet(paths["scaler"])
    return spark.read.parquet(paths["scaler"]).select("meter_id", "mean", "scale")


def load_forecaster(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame] | None:
    """The stored model and scaler, or None when none is stored.

    Only missing folders mean "no model". Any other fault, such as a storage error, is
    raised: it must not lead to a new model over the stored one.
    """
    paths = _paths(spark, data_dir)
    if not (_exists(spark, paths["model"]) and _exists(spark, paths["scaler"])):
        return None
    scaler = spark.read.parquet(paths["scaler"])
    if scaler.isEmpty():  # the last training found no eligible meter: an older model no longer counts
        return None
    return PipelineModel.load(paths["model"]), scaler


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-month forecast per meter from the stored model and scaler (training first when none is stored)."""
    stored = load_forecaster(spark, data_dir)
    if stored is None:
        train_forecaster(spark, data_dir)
        stored = load_forecaster(spark, data_dir)
    if stored is None:
        return spark.createDataFrame([], MODEL_FORECAST_SCHEMA)
    fitted, scaler = stored
    return model.model_forecast(monthly(spark, data_dir), fitted, scaler)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the fitted forecaster and scaler, load them back, and score the training samples with both.

    Returns ``meter_id, month_start, label, fitted, loaded``: predictions of the
    model in memory and of the model read back, which must be equal.
    """
    paths = _paths(spark, data_dir)
    samples = model.eligible_samples(monthly(spark, data_dir)).checkpoint()
    fitted = _fit(samples)
    if fitted is None:
        return spark.createDataFrame(
            [], "meter_id bigint, month_start date, label double, fitted double, loaded double"
        )
    fitted.write().overwrite().save(paths["model"] + "_roundtrip")
    loaded = PipelineModel.load(paths["model"] + "_roundtrip")
    keys = ["meter_id", "month_start"]
    before = fitted.transform(samples).select(*keys, "label", F.col("prediction").alias("fitted"))
    after = loaded.transform(samples).select(*keys, F.col("prediction").alias("loaded"))
    return before.join(after, keys)


def month_forecasts(spark: SparkSession, data_dir: str, m: DataFrame) -> DataFrame:
    """Both months ahead of the monthly totals ``m``, by the stored model (trained first when none is stored).

    Meters the model cannot serve (no stored scaler) get the statistical forecast,
    as do all meters when no model can be trained.
    """
    stored = load_forecaster(spark, data_dir)
    if stored is None:
        train_forecaster(spark, data_dir)
        stored = load_forecaster(spark, data_dir)
    statistical = forecast.forecasts(m)
    if stored is None:
        return statistical.select(*FORECAST_COLUMNS)
    fitted, scaler = stored
    return model.blended_forecasts(statistical, model.model_forecasts(m, fitted, scaler)).select(*FORECAST_COLUMNS)


def model_month_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month and month after per meter, from the stored model where it serves the meter."""
    return month_forecasts(spark, data_dir, monthly_once(spark, data_dir))
