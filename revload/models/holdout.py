"""Date filters that select the training and scoring sets for the ticket models."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from revload.functions.dates import first_of_month, utc_day, utc_midnight

HELD_OUT_MONTHS = 6


def in_training_period(as_of: date) -> Column:
    """Match tickets created before the six-month holdout period; false for null ``created_at``."""
    cutoff = utc_midnight(F.lit(first_of_month(as_of, 1 - HELD_OUT_MONTHS)))
    return F.col("created_at").isNotNull() & (F.col("created_at") < cutoff)


def not_filed_after(as_of: date) -> Column:
    """Match tickets created on or before ``as_of``, or with a null ``created_at``."""
    return F.col("created_at").isNull() | (utc_day("created_at") <= as_of)
