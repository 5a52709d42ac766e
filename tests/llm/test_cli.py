"""Test the command-line interface for corpus jobs."""

import pytest

from revload.llm import cli, queries
from tests.results import collect_sorted_rows


def test_job_writes_query_result(spark, books, tmp_path):
    cli.main(["fingerprints", books["small"], str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        queries.fingerprints(spark, books["small"])
    )


@pytest.mark.parametrize(
    ("corpus", "output", "message"),
    [
        ("absent", "new", "absent does not exist"),
        ("taken", "taken", "taken exists already"),
    ],
)
def test_rejects_invalid_paths_before_running_job(
    spark, tmp_path, capsys, corpus, output, message
):
    (tmp_path / "taken").mkdir()
    folders = [str(tmp_path / corpus), str(tmp_path / output)]
    with pytest.raises(SystemExit) as exc_info:
        cli.run_job(lambda *_: pytest.fail("the job ran"), folders)
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
