"""Estimate resolution hours for unresolved tickets, which the load score counts as zero effort.

Hours are roughly log-normal, so the model multiplies the median duration by one factor each for
priority, operating system and company. Each factor is fitted to the mean log residual left by the
previous ones and shrunk towards 1 for small samples. Factors are stored as tables because there
is one company factor per company.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revload.functions.ratios import null_to_zero
from revload.models.holdout import in_training_period, not_filed_after
from revload.models.store import current_model_folder, new_model_folder, publish_model
from revload.operators.joins import lookup_join
from revload.sources.folders import Folder
from revload.sources.lakehouse import Lakehouse
from revload.sources.scratch import frees_intermediates, materialize

NAME = "resolution_hours"
FACTORS = ("priority", "os", "company_id")

# Shrinkage strength: each factor is smoothed with this many pseudo-tickets of median duration.
PRIOR_TICKETS = 3

_HOURS_COLUMN = "resolution_time_hours"
_OUTPUT_COLUMNS = ("ticket_id", "company_id", "created_at", _HOURS_COLUMN)


def train(lake: Lakehouse, tickets: DataFrame, as_of: date) -> DataFrame:
    """Fit and publish the model, and return estimates for tickets outside the training set.

    These are tickets with null hours plus the holdout set: tickets with hours that are undated or
    created in the last six months or later. Non-positive hours are invalid and excluded.
    """
    hours = F.col(_HOURS_COLUMN)
    features_df = materialize(
        _extract_features(tickets.filter(hours.isNull() | (hours > 0)))
    )
    is_training = hours.isNotNull() & in_training_period(as_of)
    folder = new_model_folder(lake, NAME)
    median_hours = _fit(features_df.filter(is_training), folder)

    estimates_df = _predict(folder, features_df.filter(~is_training))
    metrics_df = estimates_df.filter(hours.isNotNull()).agg(
        F.count("*").alias("held_out_rows"),
        F.avg(F.abs(hours - F.col("estimated_hours"))).alias("mean_absolute_error"),
        F.avg(F.abs(hours - median_hours)).alias("error_of_median"),
    )
    publish_model(lake, NAME, folder, metrics_df)
    return estimates_df


def score(lake: Lakehouse, tickets: DataFrame, as_of: date) -> DataFrame:
    """Estimate missing hours for tickets created by ``as_of`` with the published model."""
    unresolved_df = _extract_features(
        tickets.filter(F.col(_HOURS_COLUMN).isNull() & not_filed_after(as_of))
    )
    return _predict(current_model_folder(lake, NAME), unresolved_df)


def _extract_features(tickets: DataFrame) -> DataFrame:
    return tickets.select(
        *_OUTPUT_COLUMNS, F.upper(F.trim("priority")).alias("priority"), "os"
    )


@frees_intermediates
def _fit(training: DataFrame, folder: Folder) -> float:
    median_hours = float(
        training.agg(F.percentile_approx(_HOURS_COLUMN, 0.5, 1_000)).first()[0] or 1
    )
    folder.write_json("typical_hours.json", median_hours)
    groups_df = materialize(
        training.groupBy(*FACTORS).agg(
            F.count("*").alias("tickets"),
            F.sum(F.log(F.col(_HOURS_COLUMN) / median_hours)).alias("unexplained"),
        )
    )
    effect = F.sum("unexplained") / (F.sum("tickets") + PRIOR_TICKETS)
    for factor in FACTORS:
        groups_df.groupBy(factor).agg(effect.alias("effect")).write.parquet(
            (folder / factor).uri
        )
        if factor != FACTORS[-1]:
            residual = F.col("unexplained") - F.col("tickets") * F.col(
                f"{factor}_effect"
            )
            groups_df = _with_effect(groups_df, folder, factor).withColumn(
                "unexplained", residual
            )
    return median_hours


def _predict(folder: Folder, features_df: DataFrame) -> DataFrame:
    estimate = F.lit(folder.read_json("typical_hours.json"))
    for factor in FACTORS:
        features_df = _with_effect(features_df, folder, factor)
        estimate *= F.exp(null_to_zero(f"{factor}_effect"))
    return features_df.select(*_OUTPUT_COLUMNS, estimate.alias("estimated_hours"))


def _with_effect(rows: DataFrame, folder: Folder, factor: str) -> DataFrame:
    """Left join a factor's log-scale effect, which is null for values unseen in training."""
    reader = rows.sparkSession.read.schema(f"{factor} string, effect double")
    effects_df = reader.parquet((folder / factor).uri).withColumnRenamed(
        "effect", f"{factor}_effect"
    )
    return lookup_join(rows, effects_df, [factor], "left")
