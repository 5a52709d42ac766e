"""Churn model: the probability that a paying company pays nothing three months from now."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month
from revload.functions.ratios import is_toxic, ratio
from revload.models.store import current_model_folder, new_model_folder, publish_model
from revload.operators.stacking import union_all
from revload.reports.fact import company_month_window, elapsed_months, is_paid
from revload.reports.retention import CHURN_HORIZON_MONTHS, has_churned
from revload.sources.lakehouse import Lakehouse
from revload.sources.scratch import materialize

NAME = "churn_risk"


def examples(fact: DataFrame, as_of: date) -> DataFrame:
    """Return features and the ``churned`` label (null if not yet known) per paid company-month."""
    outcome_known = F.col("metric_month") <= first_of_month(
        as_of, -CHURN_HORIZON_MONTHS
    )
    features = _build_features()
    return (
        elapsed_months(fact, as_of)
        .withColumns({"churned": F.when(outcome_known, has_churned()), **features})
        .filter(is_paid())
        .select("company_id", "metric_month", "churned", *features)
    )


def train(lake: Lakehouse, fact: DataFrame, as_of: date) -> DataFrame:
    """Fit and publish the model, and return scores for the holdout and current months.

    The holdout is the latest month with known outcomes. Training data ends three months earlier,
    so that training labels do not leak information from after the holdout prediction date.
    """
    holdout_month = first_of_month(as_of, -CHURN_HORIZON_MONTHS)
    month = F.col("metric_month")
    label = F.col("churned").cast("double").alias("label")
    examples_df = materialize(examples(fact, as_of))
    training_df = examples_df.filter(
        month <= first_of_month(holdout_month, -CHURN_HORIZON_MONTHS)
    )

    features = list(_build_features())
    # Add one all-zero example per class as a weak prior, so the model can fit a short history.
    prior_df = lake.spark.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4),
        ]
    )
    model = pipeline.fit(
        union_all(training_df.select(label, *features), prior_df).fillna(0)
    )
    folder = new_model_folder(lake, NAME)
    model.save(folder.uri)

    scores_df = _score(
        model, examples_df.filter(month.isin(holdout_month, first_of_month(as_of)))
    )
    holdout_df = scores_df.filter(month == holdout_month).select(
        label, "churn_probability"
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(
        holdout_df
    )
    metrics_df = holdout_df.agg(
        F.count("*").alias("held_out_rows"),
        F.when(F.min("label") < F.max("label"), auc).alias("area_under_roc"),
        F.avg("label").alias("churn_rate"),
        F.avg("churn_probability").alias("mean_probability"),
    )
    publish_model(lake, NAME, folder, metrics_df)
    return scores_df


def score(lake: Lakehouse, fact: DataFrame, as_of: date) -> DataFrame:
    """Score the companies paying in the month of ``as_of`` with the published model."""
    model = PipelineModel.load(current_model_folder(lake, NAME).uri)
    current_df = examples(fact, as_of).filter(
        F.col("metric_month") == first_of_month(as_of)
    )
    return _score(model, current_df)


def _score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    probability = vector_to_array("probability")[1].alias("churn_probability")
    return model.transform(rows).select(
        "company_id", "metric_month", "churned", probability
    )


def _build_features() -> dict[str, Column]:
    """Build point-in-time features as of each month end. No window frame includes later months."""
    lifetime = company_month_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    trailing_quarter = company_month_window().rowsBetween(-2, Window.currentRow)

    def clipped_sum(measure: str, window: WindowSpec) -> Column:
        return F.sum(F.greatest(F.col(measure).cast("double"), F.lit(0.0))).over(window)

    def log_load_ratio(window: WindowSpec) -> Column:
        return F.log1p(
            ratio(clipped_sum("support_load_score", window), clipped_sum("mrr", window))
        )

    paid_months = F.count_if(is_paid()).over(lifetime)
    toxic_months = F.count_if(is_toxic(F.col("support_load_score"), F.col("mrr"))).over(
        lifetime
    )
    return {
        "size": F.log1p("mrr"),
        "tenure": F.log1p(paid_months),
        "toxic_share": ratio(toxic_months, paid_months),
        "lifetime_burden": log_load_ratio(lifetime),
        "recent_burden": log_load_ratio(trailing_quarter),
        "recent_load": F.log1p(clipped_sum("support_load_score", trailing_quarter)),
        "recent_urgency": F.log1p(clipped_sum("priority_tickets", trailing_quarter)),
    }
