"""One month's recurring revenue per company, updated incrementally from the billing change feed."""

from collections.abc import Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from revload.functions.dates import first_of_month, date_to_month_number
from revload.operators.merge import VERSION_COLUMN, with_version_column
from revload.plans.measures import MRR_TYPE, with_billed_months
from revload.sources.lakehouse import Lakehouse, UnsuitableTableError
from revload.streaming.sinks import BEFORE_FIRST_BATCH, LiveTable, foreach_batch_once

SUBSCRIPTIONS_PER_SHARD = 256
# Leaves headroom for a dataset that starts small and grows through its change feed.
LEAST_SHARDS = 1024

_INITIAL_VERSION = -(2**63)
_ENTRY_SCHEMA = f"company_id string, subscriptions long, mrr {MRR_TYPE}"


class MonthlyRevenue:
    """Maintain the live table ``totals``, which logs each company's opening revenue and deltas.

    The stream's keyed state holds each subscription's billing for the month. A change retracts the
    previous amount and adds the new one, so a batch writes only the affected companies.

    Spark calls Python once per state key, which costs far more than processing a subscription.
    State is therefore sharded by a hash of the subscription ID, and a batch reads only its own
    changes and their shards. The number of shards is fixed when the job first starts.
    """

    def __init__(self, lake: Lakehouse, month: date):
        self._month = first_of_month(month)
        name = f"mrr_{self._month:%Y_%m}"
        self._opening = lake.silver(f"{name}_opening")
        self.totals = LiveTable(
            lake.gold(name),
            ["company_id"],
            summed=("subscriptions", "mrr"),
            stands_if="subscriptions > 0",
        )

    def keep_current(
        self, subscriptions: DataFrame, changes: DataFrame
    ) -> DataStreamWriter:
        """Apply a change stream to ``totals``. ``subscriptions`` is read only on the first run.

        That snapshot seeds the state in the first batch, as a second streaming source.
        """
        if self.totals.log.state() is None:
            self._open(subscriptions)
        num_shards = self._opening.stored_state().notes.get("shards")
        if num_shards is None:
            raise UnsuitableTableError(
                f"the state of {self.totals.log.name} has no shards; start it in a new lakehouse"
            )
        updates = self._billing(changes.withColumnRenamed("change_id", VERSION_COLUMN))
        opening = self._opening.read_stream().withColumn("is_change", F.lit(False))
        deltas = _revenue_deltas(
            updates.withColumn("is_change", F.lit(True)).unionByName(opening),
            num_shards,
        )

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.totals.apply(_sum_entries(batch_df, "company_id").dropna(), batch_id)

        return foreach_batch_once(deltas, self.totals.log, write_batch)

    def _open(self, subscriptions: DataFrame) -> None:
        billing = self._billing(with_version_column(subscriptions)).where(
            F.col("company_id").isNotNull() | (F.col("version") > _INITIAL_VERSION)
        )
        num_shards = max(LEAST_SHARDS, billing.count() // SUBSCRIPTIONS_PER_SHARD)
        entries = _sum_entries(billing, "subscription_id", "version", "company_id")
        self._opening.overwrite(entries, shards=num_shards)
        totals = _sum_entries(self._opening.read_folder(), "company_id").dropna()
        self.totals.apply(totals, BEFORE_FIRST_BATCH)

    def _billing(self, subscriptions: DataFrame) -> DataFrame:
        """Return each row's amount and company, with a null company if not billed in the month."""
        is_billed = F.lit(date_to_month_number(self._month)).between(
            F.col("first"), F.col("last")
        )
        return with_billed_months(subscriptions, self._month).select(
            "subscription_id",
            F.coalesce(VERSION_COLUMN, F.lit(_INITIAL_VERSION)).alias("version"),
            F.when(is_billed, F.col("company_id")).alias("company_id"),
            F.lit(1).cast("long").alias("subscriptions"),
            F.col("amount").cast(MRR_TYPE).alias("mrr"),
        )


def _revenue_deltas(billing: DataFrame, num_shards: int) -> DataFrame:
    """For each subscription's latest change, emit the new billing and retract the previous one."""

    # A nested function is pickled by value, so executors do not need the package installed.
    def update_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_rows = list(state.get[0]) if state.exists else []
        latest_versions, updates = {}, {}
        for pdf in batches:
            for _, key, version, *entry, is_change in pdf.to_numpy().tolist():
                if not is_change:
                    state_rows.append((key, version, *entry))
                elif version > latest_versions.get(key, _INITIAL_VERSION):
                    latest_versions[key], updates[key] = version, entry
        for key, version, *_ in state_rows:
            if key in updates and version >= latest_versions[key]:
                del updates[key]
        if updates:
            replaced = (row[2:] for row in state_rows if row[0] in updates)
            deltas = [
                *updates.values(),
                *([company, -n, -mrr] for company, n, mrr in replaced),
            ]
            yield pd.DataFrame(deltas, columns=["company_id", "subscriptions", "mrr"])
            state_rows = [row for row in state_rows if row[0] not in updates]
            state_rows += [
                (key, latest_versions[key], *entry) for key, entry in updates.items()
            ]
        state.update((state_rows,))

    state_schema = (
        f"billed array<struct<subscription_id string, version long, {_ENTRY_SCHEMA}>>"
    )
    sharded = billing.select(
        F.pmod(F.xxhash64("subscription_id"), num_shards).alias("shard"), "*"
    )
    return sharded.groupBy("shard").applyInPandasWithState(
        update_state, _ENTRY_SCHEMA, state_schema, "update", GroupStateTimeout.NoTimeout
    )


def _sum_entries(entries: DataFrame, *keys: str) -> DataFrame:
    return entries.groupBy(*keys).agg(
        F.sum("subscriptions").alias("subscriptions"),
        F.sum("mrr").cast(MRR_TYPE).alias("mrr"),
    )
