"""Exact statistics for a decimal column, computed from its histogram instead of individual rows."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from revload.functions.ratios import total
from revload.sources.scratch import materialize

# For decimal(10,2), this gives at most 100,000 distinct values per band and 100,000 bands per sign.
BAND_WIDTH = 1_000

# Prevents rounding error from dropping a value that lies exactly on a bound.
_BOUND_TOLERANCE = 1 + 1e-9


def exact_percentiles(
    df: DataFrame, keys: list[str], value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Return the row count (``rows``) and each named nearest-rank percentile per key.

    Keys and values must be non-null. Counts are accumulated within value bands and then across
    bands, so no single task has to process all the distinct values of a key.
    """
    histogram_df = materialize(_histogram(df, keys, value_col)).withColumn(
        "band", F.floor(F.col(value_col) / BAND_WIDTH)
    )
    key_window = Window.partitionBy(*keys)
    bands_df = (
        histogram_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("in_band"))
        .select(
            *keys,
            "band",
            (
                F.sum("in_band").over(key_window.orderBy("band")) - F.col("in_band")
            ).alias("below"),
            F.sum("in_band").over(key_window).alias("rows"),
        )
    )
    band_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    )

    def compute_percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("covered") * 100 >= F.col("rows") * percent, F.col(value_col))
        )

    return (
        histogram_df.join(bands_df, [*keys, "band"])
        .withColumn("covered", F.col("below") + band_running_count)
        .groupBy(*keys, "rows")
        .agg(
            *[
                compute_percentile(percent).alias(name)
                for name, percent in percentiles.items()
            ]
        )
    )


@dataclass(frozen=True)
class _ClipBounds:
    """Clipping bounds in log space, and the centre used to compute the variance."""

    low: float = -math.inf
    high: float = math.inf
    centre: float = 0.0


def clip_log_outliers(
    df: DataFrame,
    key: str,
    classes: list[str],
    value_col: str,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Sigma-clip the logarithms of positive values, per class, until convergence.

    Returns each class's ``rows``, ``outliers`` and ``outlier_sum``, plus the minimum (``low``) and
    maximum (``high``) retained value. Each iteration runs one aggregation over the materialized
    histogram and collects at most one row for each of the given ``classes``.
    """
    histogram_df = materialize(_histogram(df, [key], value_col)).withColumn(
        "log", F.log(value_col)
    )
    bounds = dict.fromkeys(classes, _ClipBounds())
    unconverged = set(classes)
    while unconverged:
        inliers_df = histogram_df.filter(
            F.col(key).isin(unconverged) & _within_bounds(key, bounds)
        )
        offset = F.col("log") - _lookup_class_bound(key, bounds, "centre")
        moments_df = inliers_df.groupBy(key).agg(
            (F.sum(offset * F.col("count")) / F.sum("count")).alias("shift"),
            (F.sum(offset * offset * F.col("count")) / F.sum("count")).alias("square"),
            F.min("log").alias("least"),
            F.max("log").alias("greatest"),
        )
        moments = {row[key]: row for row in moments_df.collect()}
        new_bounds = {
            name: _update_bounds(bounds[name], moments[name], num_stddevs)
            for name in moments
        }
        unconverged = {name for name in new_bounds if new_bounds[name] != bounds[name]}
        bounds.update(new_bounds)

    is_inlier = _within_bounds(key, bounds)
    return histogram_df.groupBy(key).agg(
        F.sum("count").alias("rows"),
        total("count", where=~is_inlier).alias("outliers"),
        F.min(F.when(is_inlier, F.col(value_col))).alias("low"),
        F.max(F.when(is_inlier, F.col(value_col))).alias("high"),
        total(F.col(value_col) * F.col("count"), where=~is_inlier).alias("outlier_sum"),
    )


def _update_bounds(
    bounds: _ClipBounds, moments: Row, num_stddevs: float
) -> _ClipBounds:
    """Return the bounds for the next iteration, or the current bounds if nothing is clipped."""
    if moments.least == moments.greatest:
        return bounds
    mean = bounds.centre + moments.shift
    variance = moments.square - moments.shift**2
    if variance < 1e-4 * moments.square:
        # Catastrophic cancellation lost too much precision; re-centre on the mean and recompute.
        return _ClipBounds(bounds.low, bounds.high, mean)
    margin = num_stddevs * math.sqrt(variance) * _BOUND_TOLERANCE
    if mean - margin <= moments.least and moments.greatest <= mean + margin:
        return bounds
    return _ClipBounds(
        max(bounds.low, mean - margin), min(bounds.high, mean + margin), mean
    )


def _within_bounds(key: str, bounds: dict[str, _ClipBounds]) -> Column:
    return F.col("log").between(
        _lookup_class_bound(key, bounds, "low"),
        _lookup_class_bound(key, bounds, "high"),
    )


def _lookup_class_bound(key: str, bounds: dict[str, _ClipBounds], field: str) -> Column:
    entries = [
        F.lit(item) for name in bounds for item in (name, getattr(bounds[name], field))
    ]
    return F.try_element_at(F.create_map(*entries), key)


def _histogram(df: DataFrame, keys: list[str], value_col: str) -> DataFrame:
    return df.groupBy(*keys, value_col).count()
