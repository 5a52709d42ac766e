"""Shuffle billions of integer rows as compressed payloads instead of individual Spark rows.

A Spark row of two integers takes about twice the bytes of a packed row, and far longer to process.
Operators that emit a row for every word in the corpus therefore send one payload per block and
target, stored in the ``parcel`` column.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revload.llm.arrays import mix64, run_offsets

ROWS_PER_SHARD = 1_000_000
MOST_PARCELS = 4_096

Batches = Iterator[pa.RecordBatch]
Emitter = Callable[[Batches], Iterator[Sequence[np.ndarray]]]

_PAYLOAD_SCHEMA = "target long, parcel binary"


def shard_count(spark: SparkSession, rows: float) -> int:
    """Return a shard count that fits each shard in worker memory and gives every core several."""
    return max(
        4 * spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_SHARD)
    )


def assign_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into shards, preserving sort order across shards."""
    return ((hashes >> 32) * np.uint64(shards) >> 32).view(np.int64)


def scatter(rows: DataFrame, send: Emitter, targets: int) -> DataFrame:
    """Pack the blocks that ``send`` emits for ``rows`` into ``target`` and ``parcel`` columns.

    A block is a sequence of integer columns. The first holds each row's target, and ``targets`` is
    the approximate number of distinct targets. With very many, a block would split into single-row
    payloads, so fan-out is capped at ``MOST_PARCELS``: payloads are first shuffled to groups of
    targets, where they are coalesced into blocks and split again. Rows with the same source block
    and target stay contiguous and in order.
    """
    n_stages = max(1, math.ceil(math.log(max(targets, 1), MOST_PARCELS)))
    fan_out = math.ceil(targets ** (1 / n_stages))
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for stage in range(1, n_stages):
        rows = (
            rows.mapInArrow(
                partial(_split_into_payloads, send, fan_out**stage), _PAYLOAD_SCHEMA
            )
            .withColumn(
                "lane",
                F.spark_partition_id() % math.ceil(n_partitions / fan_out**stage),
            )
            .repartition("target", "lane")
            .sortWithinPartitions("target")
        )
        send = _coalesce_payloads
    return rows.mapInArrow(partial(_split_into_payloads, send, None), _PAYLOAD_SCHEMA)


def partition_round_robin(payloads: DataFrame, shards: int) -> DataFrame:
    """Assign shards to partitions round-robin and sort each partition by shard.

    Hash partitioning would cause skew, since several shards could collide in one partition.
    """
    n_partitions = min(
        shards, int(payloads.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = payloads.repartitionById(n_partitions, F.col("target").cast("int"))
    return partitioned.sortWithinPartitions("target")


def unpack_payloads(payloads: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Unpack and concatenate one target's payloads, dropping the leading target column."""
    return np.concatenate(
        [unpack(payload.as_py())[1:] for payload in payloads["parcel"]], axis=1
    )


def group_by_target(batches: Batches) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each target and its :func:`unpack_payloads` output. Input must be sorted by target."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["target"].to_pylist(), batch["parcel"])
    )
    for target, group in groupby(rows, itemgetter(0)):
        yield target, unpack_payloads(
            pa.table({"parcel": [payload for _, payload in group]})
        )


def pack(*columns: np.ndarray) -> bytes:
    """Split equal-length integer columns into byte planes and compress them into a payload."""
    table = np.stack(columns, dtype="<i8", casting="unsafe")
    planes = table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1)
    return bytes([len(columns)]) + zstandard.compress(
        np.ascontiguousarray(planes).tobytes(), 1
    )


def unpack(parcel: bytes) -> np.ndarray:
    """Decompress a payload into an int64 array of shape ``(n_columns, n_rows)``."""
    n_columns = parcel[0]
    data = np.frombuffer(zstandard.decompress(parcel[1:]), np.uint8)
    planes = data.reshape(n_columns, 8, len(data) // (8 * n_columns))
    table = np.empty((n_columns, planes.shape[2], 8), np.uint8)
    for byte in range(8):
        table[:, :, byte] = planes[:, byte]
    return table.view("<i8")[:, :, 0]


def _split_into_payloads(
    send: Emitter, groups: int | None, batches: Batches
) -> Batches:
    """Split each block into one payload per target, or per target group if ``groups`` is set."""
    for columns in send(batches):
        targets = assign_shards(mix64(columns[0]), groups) if groups else columns[0]
        order = np.argsort(targets, kind="stable")
        offsets = run_offsets(targets[order])
        indices = (order[start:end] for start, end in zip(offsets, offsets[1:]))
        payloads = pa.array(
            [pack(*(col[idx] for col in columns)) for idx in indices], pa.binary()
        )
        yield pa.record_batch(
            {"target": targets[order[offsets[:-1]]], "parcel": payloads}
        )


def _coalesce_payloads(batches: Batches) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for payload in (payload for batch in batches for payload in batch["parcel"]):
        buffer.append(unpack(payload.as_py()))
        n_rows += buffer[-1].shape[1]
        if n_rows >= ROWS_PER_SHARD // 2:
            yield np.concatenate(buffer, axis=1)
            buffer, n_rows = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)
