"""Materialize intermediate results in the shared checkpoint folder to survive executor loss."""

import tempfile
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from revload.sources.folders import Folder

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_FOLDERS: WeakKeyDictionary[DataFrame, Folder] = WeakKeyDictionary()
_MATERIALIZED_BY_STEP: ContextVar[list[DataFrame]] = ContextVar("stored_by_step")


def scratch_folder(spark: SparkSession) -> Folder:
    """A new, empty folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return Folder(spark, _get_checkpoint_root(spark)).temporary_child("revload-")


def materialize(df: DataFrame) -> DataFrame:
    """Write to Parquet and read back, truncating lineage and giving Spark size statistics."""
    folder = scratch_folder(df.sparkSession) / "rows"
    df.write.parquet(folder.uri)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.uri)
    _FOLDERS[materialized_df] = folder
    _MATERIALIZED_BY_STEP.get([]).append(materialized_df)
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result that will not be read again.

    Only the folder created for that result is removed. This is a no-op for any other DataFrame.
    """
    if folder := _FOLDERS.pop(df, None):
        folder.remove_temporary()


def frees_intermediates(
    step: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a step to :func:`release` its materialized DataFrames on exit, even on error.

    Only a returned DataFrame is retained, and it is materialized first if necessary.
    Any other return value must not contain a DataFrame.
    """

    @wraps(step)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        parent_dfs = _MATERIALIZED_BY_STEP.get([])
        step_dfs = []
        result = None
        token = _MATERIALIZED_BY_STEP.set(step_dfs)
        try:
            result = step(*args, **kwargs)
            if isinstance(result, DataFrame) and result not in _FOLDERS:
                result = materialize(result)
            return result
        finally:
            _MATERIALIZED_BY_STEP.reset(token)
            for df in step_dfs:
                if df is result:
                    parent_dfs.append(df)
                else:
                    release(df)

    return wrapper


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="revload-"))
    return sc.getCheckpointDir()
