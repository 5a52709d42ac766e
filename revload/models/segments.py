"""K-means segmentation of paying companies by revenue, support load and urgency."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.models.store import current_model_folder, new_model_folder, publish_model
from revload.reports.fact import paying_year
from revload.sources.lakehouse import Lakehouse
from revload.sources.scratch import materialize

NAME = "company_segments"
_MEASURES = ("mrr", "support_load", "priority_tickets")


def train(
    lake: Lakehouse, fact: DataFrame, as_of: date, segments: int = 5
) -> DataFrame:
    """Cluster companies on trailing twelve-month totals, and publish the scaler and centroids.

    The totals are heavy-tailed, so they are log-transformed and standardized before k-means. If
    there are no paying companies, training is skipped and no model is published.
    """
    companies = materialize(paying_year(fact, as_of))
    count = companies.count()
    if not count:
        return companies.withColumn("segment", F.lit(0))
    pipeline = Pipeline(
        stages=[
            StandardScaler(inputCol="logs", outputCol="features", withMean=True),
            KMeans(k=segments, predictionCol="segment", seed=0, maxIter=50, tol=0.01),
        ]
    )
    model = pipeline.fit(_with_log_features(companies))
    folder = new_model_folder(lake, NAME)
    model.save(folder.uri)

    segmented_df = _assign_segments(model, companies)
    metrics_df = segmented_df.agg(
        F.count("*").alias("companies"),
        F.count_distinct("segment").alias("segments"),
        F.lit(model.stages[-1].summary.trainingCost / count).alias(
            "mean_squared_distance"
        ),
    )
    publish_model(lake, NAME, folder, metrics_df)
    return segmented_df


def score(lake: Lakehouse, fact: DataFrame, as_of: date) -> DataFrame:
    """Assign companies to the published model's segments, keeping segment ids stable over time."""
    model = PipelineModel.load(current_model_folder(lake, NAME).uri)
    return _assign_segments(model, paying_year(fact, as_of))


def _with_log_features(companies: DataFrame) -> DataFrame:
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in _MEASURES
    ]
    return companies.withColumn("logs", array_to_vector(F.array(*log_cols)))


def _assign_segments(model: PipelineModel, companies: DataFrame) -> DataFrame:
    return model.transform(_with_log_features(companies)).select(
        *companies.columns, "segment"
    )
