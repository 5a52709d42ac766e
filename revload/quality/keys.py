"""Key audits: duplicate ids, orphan references, duplicate accounts and label variants."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revload.functions.ordering import sort_key
from revload.functions.ratios import total
from revload.operators.components import link_by_shared_label
from revload.operators.joins import lookup_join
from revload.operators.repeats import count_duplicate_versions
from revload.operators.stacking import union_all, union_with_label
from revload.schemas import ENTITIES, Entity
from revload.sources.extracts import Feeds
from revload.sources.scratch import materialize

# Characters ignored when matching company names: space, period, comma and hyphen.
_NAME_PUNCTUATION = " .,-"


def find_duplicate_ids(raw: Feeds) -> DataFrame:
    """Find ids with multiple rows, distinguishing exact duplicates from conflicting versions."""
    return union_with_label(
        "table_name",
        {
            entity.raw_table: _summarize_duplicate_ids(df, entity)
            for entity, df in zip(ENTITIES, raw)
        },
    )


def find_orphan_references(raw: Feeds) -> DataFrame:
    """Find billing and help-desk company ids missing from the CRM, which the fact table drops.

    Rows with a null company id form one group. ``likely_company_id`` is the CRM id that differs
    only in case or leading and trailing spaces.
    """
    referenced_ids = (
        union_all(
            raw.subscriptions.withColumn("billed", F.lit(1)),
            raw.support_tickets.withColumn("filed", F.lit(1)),
        )
        .groupBy("company_id")
        .agg(
            F.count("billed").alias("subscriptions"),
            F.count("filed").alias("tickets"),
            total("monthly_amount").alias("monthly_amount"),
            total("resolution_time_hours").alias("resolution_hours"),
        )
    )
    normalized_id = F.upper(F.trim("company_id")).alias("tidied")
    known_ids = raw.companies.select("company_id").dropna().distinct()
    id_lookup = known_ids.groupBy(normalized_id).agg(
        F.min("company_id").alias("likely_company_id")
    )
    return (
        referenced_ids.join(known_ids, "company_id", "left_anti")
        .select("*", normalized_id)
        .join(id_lookup, "tidied", "left")
        .drop("tidied")
    )


def find_duplicate_accounts(raw_companies: DataFrame) -> DataFrame:
    """Group company ids into connected components linked by shared names.

    Older rows of an id are included. Name matching ignores case, spaces, periods, commas and
    hyphens. ``group_id`` is the group's smallest id.
    """
    name_key = F.nullif(
        F.translate(F.lower("company_name"), _NAME_PUNCTUATION, ""), F.lit("")
    )
    links = link_by_shared_label(
        raw_companies.withColumn("name_key", name_key), "company_id", "name_key"
    ).toDF("company_id", "group_id")
    group_sizes = materialize(
        links.groupBy("group_id").agg((F.count("*") + 1).alias("group_size"))
    )
    group_members = union_all(
        lookup_join(links, group_sizes, ["group_id"], "inner"),
        group_sizes.withColumn("company_id", F.col("group_id")),
    )
    return (
        raw_companies.select("company_id")
        .dropna()
        .distinct()
        .join(group_members, "company_id", "left")
        .select(
            "company_id",
            F.coalesce("group_id", "company_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def find_industry_label_variants(companies: DataFrame) -> DataFrame:
    """Find labels that match a more frequent label after trimming and lowercasing.

    Reports group by the exact label, so each variant splits an industry, and the resulting small
    group can top a ranking by chance.
    """
    label_window = Window.partitionBy(F.lower(F.trim("industry")))
    canonical_label = F.min_by(
        "industry", sort_key(-F.col("companies"), "industry")
    ).over(label_window)
    return (
        companies.groupBy("industry")
        .agg(F.count("*").alias("companies"))
        .withColumn("usual_label", canonical_label)
        .filter(F.col("industry") != F.col("usual_label"))
    )


def _summarize_duplicate_ids(df: DataFrame, entity: Entity) -> DataFrame:
    return (
        count_duplicate_versions(df.select(*entity.columns), entity.key)
        .groupBy(F.col(entity.key).alias("key_value"))
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("versions") > 1)
    )
