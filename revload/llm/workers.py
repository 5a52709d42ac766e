"""Helpers for running Arrow UDFs on executors in size-limited slices."""

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from revload.llm.arrays import lengths_to_offsets, run_offsets
from revload.sources.scratch import scratch_folder

SLICE_SIZE = 2**20

_SHIPPED_CONTEXTS = weakref.WeakSet()
_SHIP_LOCK = threading.Lock()


def make_batch_udf(
    spark: SparkSession, batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to slices of a non-null string or array column.

    ``batch_fn`` is broadcast, so each Python worker reuses one instance, including its cached
    state, across tasks.
    """
    ship_package(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(batch, SLICE_SIZE):
                yield broadcast_fn.value(batch[row_slice])

    return F.arrow_udf(apply, return_type)


def slice_by_size(values: pa.Array, size: int) -> list[slice]:
    """Split rows into slices of at most ``size`` bytes or items, excluding each one's last row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(length_fn(values).to_numpy().astype(np.int64) + 1)[:-1]
    boundaries = run_offsets(starts // size).tolist()
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    with _SHIP_LOCK:
        if spark.sparkContext in _SHIPPED_CONTEXTS:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(files("revload"), "revload"):
                archive.writestr(name, source)
        folder = scratch_folder(spark)
        folder.write_bytes(f"{folder.name}.zip", buffer.getvalue())
        spark.sparkContext.addPyFile((folder / f"{folder.name}.zip").uri)
        _SHIPPED_CONTEXTS.add(spark.sparkContext)


def _iter_module_files(package, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in package.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
