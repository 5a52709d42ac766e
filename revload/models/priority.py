"""Impute priorities missing from ticket telemetry instead of assuming all or none are high.

Uses Naive Bayes on resolution hours, operating system and creation time. The model needs only
counts, so training takes a single aggregation regardless of the number of tickets.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revload.functions.dates import SECONDS_PER_DAY, SECONDS_PER_HOUR, utc_day
from revload.functions.telemetry import PRIORITIES, UNKNOWN_PRIORITY, priority_class
from revload.models.holdout import in_training_period, not_filed_after
from revload.models.store import current_model_folder, new_model_folder, publish_model
from revload.operators.stacking import union_all
from revload.sources.lakehouse import Lakehouse
from revload.sources.scratch import materialize

NAME = "ticket_priority"


def train(lake: Lakehouse, tickets: DataFrame, as_of: date) -> DataFrame:
    """Fit and publish the model, and return predictions for tickets outside the training set.

    These are tickets with unknown priority plus the holdout set: tickets with known priority
    that are undated or created in the last six months or later.
    """
    features = _feature_columns()
    features_df = materialize(_extract_features(tickets))
    has_label = F.col("priority_class") != UNKNOWN_PRIORITY
    is_training = has_label & in_training_period(as_of)
    label = F.array_position(F.lit(list(PRIORITIES)), F.col("priority_class")) - 1
    counts_df = (
        features_df.filter(is_training).groupBy(label.alias("label"), *features).count()
    )
    # Add one null-feature row per priority to keep all three classes, even if training lacks one.
    prior_df = lake.spark.range(len(PRIORITIES), numPartitions=1).select(
        F.col("id").alias("label"), F.lit(1).alias("count")
    )
    pipeline = Pipeline(
        stages=[
            FeatureHasher(
                inputCols=list(features), outputCol="features", numFeatures=2**13
            ),
            NaiveBayes(weightCol="count", smoothing=0.01),
        ]
    )
    model = pipeline.fit(union_all(counts_df, prior_df))
    folder = new_model_folder(lake, NAME)
    model.save(folder.uri)

    predictions_df = _predict(model, features_df.filter(~is_training))

    def match_rate(priority: Column | str) -> Column:
        return F.avg((F.col("priority_class") == priority).cast("double"))

    metrics_df = predictions_df.filter(has_label).agg(
        F.count("*").alias("held_out_rows"),
        match_rate(F.col("predicted_priority")).alias("accuracy"),
        F.greatest(*map(match_rate, PRIORITIES)).alias("commonest_class_share"),
    )
    publish_model(lake, NAME, folder, metrics_df)
    return predictions_df


def score(lake: Lakehouse, tickets: DataFrame, as_of: date) -> DataFrame:
    """Predict unknown priorities for tickets created by ``as_of`` with the published model."""
    model = PipelineModel.load(current_model_folder(lake, NAME).uri)
    features_df = _extract_features(tickets.filter(not_filed_after(as_of)))
    return _predict(
        model, features_df.filter(F.col("priority_class") == UNKNOWN_PRIORITY)
    )


def _extract_features(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        "ticket_id",
        "created_at",
        priority_class("priority").alias("priority_class"),
        *[
            feature.cast("string").alias(name)
            for name, feature in _feature_columns().items()
        ],
    )


def _predict(model: PipelineModel, features_df: DataFrame) -> DataFrame:
    predicted = F.lit(list(PRIORITIES))[F.col("prediction").cast("int")]
    return model.transform(features_df).select(
        "ticket_id",
        "created_at",
        "priority_class",
        predicted.alias("predicted_priority"),
    )


def _feature_columns() -> dict[str, Column]:
    """Return categorical features. The model ignores nulls; each log-scale hours bin spans 28%."""
    second_of_day = F.pmod(F.unix_seconds("created_at"), F.lit(SECONDS_PER_DAY))
    return {
        "hours_band": F.floor(F.log("resolution_time_hours") * 4),
        "os": F.col("os"),
        "hour_filed": F.floor(second_of_day / SECONDS_PER_HOUR),
        "on_weekend": F.weekday(utc_day("created_at")) >= 5,
    }
