"""SCD Type 2 company dimension. The merged dimension keeps only each company's latest state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.dates import utc_day
from revload.operators.merge import VERSION_COLUMN, latest_changes, with_version_column
from revload.operators.stacking import union_all


def build_company_history(companies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per company and date range with the same end-of-day name and industry.

    Both bounds are inclusive. ``valid_from`` is null for a state that predates the change feed, and
    ``valid_to`` is null for the current state. As in a merge, an older change never overwrites a
    newer one. Changes are first deduplicated to one per company and day, which bounds the size of
    each window partition.
    """
    columns = ["company_id", "company_name", "industry"]
    dated_changes = changes.select(
        *columns, "change_id", utc_day("changed_at").alias("valid_from")
    )
    versions = union_all(
        with_version_column(companies).select(*columns, VERSION_COLUMN),
        latest_changes(dated_changes, "company_id", "valid_from"),
    )
    company_window = Window.partitionBy("company_id").orderBy("valid_from")
    tracked_attrs = F.struct("company_name", "industry")
    return (
        versions.withColumn("newest", F.max(VERSION_COLUMN).over(company_window))
        .filter(F.col(VERSION_COLUMN).eqNullSafe(F.col("newest")))
        .withColumn("before", F.lag(tracked_attrs).over(company_window))
        .filter(~tracked_attrs.eqNullSafe(F.col("before")))
        .select(
            *columns,
            "valid_from",
            (F.lead("valid_from").over(company_window) - 1).alias("valid_to")
        )
    )
