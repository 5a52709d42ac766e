"""Materialized intermediate results are deleted once they are no longer needed."""

import pytest

from revload.operators import components
from revload.sources.folders import Folder
from revload.sources.scratch import frees_intermediates, materialize, release
from tests.results import collect_sorted_rows


def is_stored(rows):
    return all(Folder(rows.sparkSession, path).exists() for path in rows.inputFiles())


def test_release_deletes_files_only_when_passed_the_materialized_dataframe(
    spark, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    input_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(input_df)

    release(input_df)
    release(materialized_df.select("id"))
    assert is_stored(input_df) and is_stored(materialized_df)

    release(materialized_df)
    release(materialized_df)
    assert is_stored(input_df) and not is_stored(materialized_df)


def test_step_releases_intermediates_but_keeps_input_and_result(spark):
    input_df = materialize(spark.range(3))
    intermediates = []

    @frees_intermediates
    def double_and_increment(rows):
        intermediates.append(materialize(rows.selectExpr("2 * id AS id")))
        return intermediates[-1].selectExpr("id + 1 AS id")

    @frees_intermediates
    def apply_twice(rows):
        intermediates.append(first_pass_df := double_and_increment(rows))
        return double_and_increment(first_pass_df)

    assert collect_sorted_rows(apply_twice(input_df)) == [(3,), (7,), (11,)]
    assert (
        is_stored(input_df)
        and len(intermediates) == 3
        and not any(map(is_stored, intermediates))
    )


def test_failed_step_releases_intermediates(spark):
    intermediates = []

    @frees_intermediates
    def materialize_and_fail():
        intermediates.append(materialize(spark.range(3)))
        raise RuntimeError("stopped by the test")

    with pytest.raises(RuntimeError, match="stopped by the test"):
        materialize_and_fail()
    assert not is_stored(intermediates[0])


def test_connected_components_retains_only_final_iteration(spark, monkeypatch):
    iteration_dfs = []

    def materialize_and_track(rows):
        iteration_dfs.append(materialize(rows))
        return iteration_dfs[-1]

    monkeypatch.setattr(components, "materialize", materialize_and_track)
    edges_df = spark.range(1, 9).selectExpr("id AS node", "id - 1 AS root")
    assert collect_sorted_rows(components.connected_components(edges_df)) == [
        (n, 0) for n in range(1, 9)
    ]
    assert (
        len(iteration_dfs) > 2
        and list(filter(is_stored, iteration_dfs)) == iteration_dfs[-1:]
    )
