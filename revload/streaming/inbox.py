"""Streaming file source that reads Parquet files from an inbox folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from revload.session import streaming_session
from revload.sources.folders import Folder
from revload.sources.scratch import scratch_folder


def read_inbox(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = streaming_session(spark).readStream.options(maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(schema).parquet(folder, recursiveFileLookup=True)


def process_available_input(writer: DataStreamWriter) -> None:
    """Run a streaming job until it has processed all available input, then stop it."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], num_batches: int = 3
) -> None:
    """Backfill a streaming job with all rows of ``df``, split randomly into ``num_batches``.

    The job is stopped after the first batch and restarted for the rest, so every backfill
    also exercises checkpoint recovery.
    """
    spark = df.sparkSession
    scratch = scratch_folder(spark)
    staging = scratch / "waiting"
    inbox = scratch / "inbox"
    batched_df = df.withColumn("batch", F.floor(F.rand(seed=0) * num_batches))
    batched_df.write.partitionBy("batch").parquet(staging.uri)
    if not staging.matches("batch=*"):
        # Send one batch even for empty input, so that the job writes its empty result.
        df.write.parquet((staging / "batch=0").uri)
    batch_dirs = [Folder(spark, path) for path in staging.matches("batch=*")]
    files_per_batch = max(len(batch_dir.matches("part-*")) for batch_dir in batch_dirs)

    for run_dirs in filter(None, (batch_dirs[:1], batch_dirs[1:])):
        for batch_dir in run_dirs:
            batch_dir.move_to(inbox / batch_dir.name)
        process_available_input(
            job(read_inbox(spark, inbox.uri, df.schema, files_per_batch))
        )
