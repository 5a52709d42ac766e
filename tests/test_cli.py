"""End-to-end CLI tests, from CSV files on disk to reports. All data is synthetic."""

import gzip
import shutil
import uuid
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from revload.cli import main
from revload.definitions import load_definition
from revload.registry import MODELS, REPORTS
from revload.schemas import TICKETS
from tests.books import company, dumps, subscription, ticket, write_extracts
from tests.results import (
    APPROXIMATE_QUERIES,
    NAMED_QUERIES,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)

JUNE = ("--as-of", "2026-06-30")
JULY = ("--as-of", "2026-07-31")

EXPORTS = {
    "raw_companies 1.csv": [
        "company_id,company_name,created_at,industry",
        'C-1,"Lark, Finch",2026-01-05 08:00:00,Law',
    ],
    "raw_subscriptions 1.csv": [
        "subscription_id,company_id,plan_name,monthly_amount,status,start_date,end_date",
        "S-1,C-1,Base,40.00,active,2026-05-20,",
    ],
    "raw_support_tickets 1.csv": [
        "ticket_id,company_id,created_at,resolution_time_hours,status,telemetry_metadata",
        'T-1,C-1,2026-06-01 00:00:00,19.00,solved,"{""os"": ""Slate"", ""priority"": ""High""}"',
    ],
}


def make_cli_runner(root):
    """Build a function that runs a command on the lakehouse at ``root`` and returns its exit code."""
    prefix = f"t{uuid.uuid4().hex[:8]}_"

    def run(*args):
        args = [str(arg).replace("{prefix}", prefix) for arg in args]
        return main([*args, "--lakehouse", str(root), "--prefix", prefix])

    return run


@pytest.fixture
def revload(spark, tmp_path):
    return make_cli_runner(tmp_path / "lake")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name, lines in EXPORTS.items():
        (landing_dir / name).write_bytes("\r\n".join(lines).encode())
    return landing_dir


@pytest.fixture
def damaged(landing):
    path = landing / "raw_support_tickets 2.csv"
    path.write_text(
        ",".join(TICKETS.columns) + "\nT-2,C-1,,-1,open,\nT-3,C-1,never,,open,\n"
    )
    return path


@pytest.fixture
def output(spark, revload, tmp_path):
    """Provide a function that runs a command and reads its Parquet output as a DataFrame."""

    def run(*args):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        assert revload(*args, "--output", output_dir) == 0
        return spark.read.parquet(output_dir)

    return run


def test_runs_pipeline_layer_by_layer(revload, output, landing, tmp_path, capsys):
    assert main(["audit", "--source", str(landing)]) == 0
    assert revload("bronze", "--source", landing) == 0
    assert revload("silver", *JUNE) == 0
    assert revload("gold", *JUNE) == 0
    assert revload("validate", *JUNE) == 0
    assert "company_monthly_metrics: 2 rows" in capsys.readouterr().out

    assert collect_sorted_rows(output("report", "most_expensive_industries")) == [
        (1, "Law", 0.5)
    ]
    segments_df = output(
        "report", "toxic_segments", "--threshold", "0.75", "--unit-cost", "1.5"
    )
    assert collect_sorted_rows(segments_df) == [("Law", 2026, 1, 40, 30, 0.75, False)]

    query = "SELECT company_name, sum(mrr) mrr FROM {prefix}gold.company_monthly_metrics GROUP BY 1"
    assert (
        revload("sql", query, "--output", tmp_path / "export", "--output-format", "csv")
        == 0
    )
    (export_path,) = (tmp_path / "export").glob("*.csv")
    assert export_path.read_text() == 'company_name,mrr\n"Lark, Finch",80.00\n'


def test_rebuild_reports_rejected_files_and_is_idempotent(
    revload, landing, damaged, capsys
):
    assert main(["audit", "--source", str(landing)]) == 1
    rejection_message = capsys.readouterr().out
    assert (
        rejection_message
        == f"refused file:{damaged}: 1 bad records, the first on line 3\n"
    )

    assert revload("rebuild", "--source", landing, *JUNE) == 0
    first_stdout = capsys.readouterr().out
    assert rejection_message in first_stdout
    assert "raw_support_tickets: 1 rows" in first_stdout
    assert "company_monthly_metrics grain_unique (2 rows): ok" in first_stdout
    assert revload("rebuild", "--source", landing, *JUNE) == 0
    assert capsys.readouterr().out == first_stdout

    revload("tables")
    assert capsys.readouterr().out.count(" rows in file:") == 11
    revload("unused")
    assert capsys.readouterr().out.count("/v00000002/replaced\n") == 11


def test_bronze_rejects_empty_file_and_continues_past_missing_feed(
    revload, tmp_path, capsys
):
    (tmp_path / "raw_companies.csv").touch()
    tickets_file = "raw_support_tickets 1.csv"
    (tmp_path / tickets_file).write_text(
        "\n".join(EXPORTS[tickets_file]).replace("19.00", "1e2")
    )
    assert revload("bronze", "--source", tmp_path) == 0
    stdout = capsys.readouterr().out
    assert f"refused file:{tmp_path}/raw_companies.csv: wrong header" in stdout
    assert "raw_subscriptions: 0 rows from 0 files" in stdout
    assert "raw_support_tickets: 1 rows from 1 files" in stdout


def test_append_does_not_reread_ingested_files(revload, tmp_path, capsys):
    ingested_path = tmp_path / "raw_companies.csv.gz"
    content = "\n".join(EXPORTS["raw_companies 1.csv"])
    ingested_path.write_bytes(gzip.compress(content.encode()))
    append_command = (
        "bronze",
        "--source",
        tmp_path,
        "--mode",
        "append",
        "--only",
        "companies",
    )
    assert revload(*append_command) == 0
    ingested_path.write_text("no longer gzip, so reading it would fail")
    (tmp_path / "raw_companies 2.csv").write_text(content)
    assert revload(*append_command) == 0
    assert capsys.readouterr().out.count("raw_companies: 1 rows from 1 files") == 2


def test_warns_about_truncated_calendar_and_placeholder_date(revload, tmp_path, capsys):
    data_dir = write_extracts(
        tmp_path,
        raw_subscriptions=[subscription("S", "A", 10, "2026-05-01", "2099-12-31")],
        raw_support_tickets=[
            ticket("T", "A", created_at) for created_at in ("2026-05-31", "2026-06-01")
        ],
    )
    assert revload("silver", *JUNE, "--dumps", data_dir) == 0
    assert "from 2026 to 2099" in capsys.readouterr().err
    revload(
        "silver",
        *JUNE,
        "--dumps",
        data_dir,
        "--first-month",
        "2026-06-01",
        "--months-ahead",
        6,
    )
    assert "leave out revenue of 8770.00 and 1 tickets" in capsys.readouterr().err


def test_only_ratio_reports_accept_legacy_fact_table(revload, output, books, capsys):
    revload("silver", *JUNE, "--dumps", books["odd"])
    revload("gold", *JUNE, "--legacy-rules")
    fact_reports = [
        name for name, job in REPORTS.items() if "fact" in job.__code__.co_names
    ]
    assert {"net_revenue_retention", "churn_after_spike", "toxic_streaks"} < set(
        fact_reports
    )
    model_commands = [
        (step, name) for step in ("train", "score") for name in list(MODELS)[:2]
    ]
    engagement_command = ("engagement", "--usage", books["odd"])
    report_commands = [
        ("report", name, "--dumps", books["odd"]) for name in fact_reports
    ]
    for command in [*report_commands, *model_commands, ("star",), engagement_command]:
        assert revload(*command) == 2
        assert "the fact lacks months" in capsys.readouterr().err
    for name in ("toxic_score", "most_expensive_industries"):
        assert not output("report", name).isEmpty()


@pytest.fixture
def drops_its_views(spark):
    """Drop a test's temporary views, which later tests would otherwise see in every namespace."""

    def list_temp_views():
        return {
            view.viewName
            for view in spark.sql("SHOW VIEWS").collect()
            if view.isTemporary
        }

    existing_views = list_temp_views()
    yield
    for name in list_temp_views() - existing_views:
        spark.catalog.dropTempView(name)


@pytest.mark.usefixtures("drops_its_views")
def test_builds_and_reports_from_catalog_tables(
    spark, revload, output, tmp_path, capsys
):
    subscriptions = [
        subscription("S", company_id, 40, "2026-05-01") for company_id in "AB"
    ]
    raw_dfs = dumps(
        spark,
        [company("A"), company("B")],
        subscriptions,
        [ticket("T", "A", "2026-06-01", 19)],
    )
    table_names = ["crm_accounts", "billing_contracts", "desk_cases"]
    for name, df in zip(table_names, raw_dfs):
        df.selectExpr(*reversed(df.columns), "1 AS extra").createOrReplaceTempView(name)

    assert revload("silver", *JUNE, "--raw-tables", *table_names[:2], "nowhere") == 2
    assert "no table nowhere" in capsys.readouterr().err
    assert (
        revload("silver", *JUNE, "--raw-tables", *table_names[:2], table_names[0]) == 2
    )
    assert "crm_accounts lacks the columns ticket_id" in capsys.readouterr().err
    assert not (tmp_path / "lake").exists()

    published_df = output("publish", *JUNE, "--raw-tables", *table_names).drop("as_of")
    assert ("company_monthly_metrics", 4, 4, 160, 20) in collect_sorted_rows(
        published_df
    )
    fact_df = spark.read.parquet(str(tmp_path / "lake/gold/company_monthly_metrics"))
    fact_df.createOrReplaceTempView("their_kpis")
    fact_df.filter(
        "company_id = 'A' OR month(metric_month) = 6"
    ).createOrReplaceTempView("their_gaps")
    most_expensive_df = output(
        "report", "most_expensive_industries", "--fact-table", "their_gaps"
    )
    assert collect_sorted_rows(most_expensive_df) == [(1, "Retail", 0.5)]
    assert (
        output("report", "toxic_streaks", *JUNE, "--fact-table", "their_kpis").count()
        == 1
    )
    assert revload("report", "toxic_streaks", *JUNE, "--fact-table", "their_gaps") == 2


def test_failed_check_sets_exit_code_and_remaining_checks_run(
    revload, landing, damaged, capsys
):
    revload("bronze", "--source", landing, "--mode", "salvage")
    assert (
        "raw_support_tickets_quarantine: 1 lines set aside" in capsys.readouterr().out
    )
    revload("silver", *JUNE)
    assert revload("validate", *JUNE, "--layers", "silver") == 1
    stdout = capsys.readouterr().out
    assert "support_tickets hours_positive (2 rows): FAILED by 1" in stdout
    assert stdout.count(": ok") == 7


def test_reports_missing_or_invalid_input_without_traceback(revload, tmp_path, capsys):
    assert revload("gold", *JUNE) == 2
    assert "silver.companies has not been stored" in capsys.readouterr().err
    assert revload("bronze", "--source", tmp_path / "nowhere") == 2
    assert "nowhere" in capsys.readouterr().err
    assert revload("sql", "SELEKT 1") == 2
    assert "SELEKT" in capsys.readouterr().err


def test_month_end_restatements_and_refresh_match_reference_sql(revload, output, books):
    data_dir = books["odd"]
    assert revload("resume", "--dumps", data_dir, "--label", "june", *JUNE) == 0
    restatements_df = output("restatements", "--changes", data_dir, *JULY)
    assert_same_rows(
        restatements_df, run_sql(data_dir, load_definition("gold_restatement_report"))
    )

    assert revload("merge", "--changes", data_dir, "--only", "support_tickets") == 0
    assert revload("refresh", "--changes", data_dir, *JULY) == 0
    fact_df = output("sql", "TABLE {prefix}gold.company_monthly_metrics")
    assert_same_rows(
        fact_df, run_sql(data_dir, load_definition("gold_incremental_refresh"))
    )


def test_stream_from_inbox_matches_reference_sql(revload, output, books, tmp_path):
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()
    shutil.copy(Path(books["odd"], "raw_support_tickets.parquet"), inbox_dir)
    assert revload("stream", "spike_alerts", "--inbox", inbox_dir) == 0
    expected = run_sql(books["odd"], load_definition("high_priority_spikes"))
    assert_same_rows(output("live", "spike_alerts"), expected)


@pytest.fixture(scope="module")
def stored_reports(spark, books, tmp_path_factory):
    """Run every report on a bucketed lakehouse of edge-case data and return the output directory."""
    output_dir = tmp_path_factory.mktemp("reports")
    dump_args = ("--dumps", books["odd"])
    run = make_cli_runner(output_dir / "lake")
    run("silver", *JUNE, *dump_args)
    run("gold", *JUNE, "--buckets", 3)
    run("star")
    run("train", "churn_risk")
    run("score", "churn_risk", "--output", output_dir / "churn_risk")

    def run_report(name):
        return run(
            "report",
            name,
            *dump_args,
            "--changes",
            books["odd"],
            "--output",
            output_dir / name,
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        assert set(pool.map(run_report, REPORTS)) == {0}
    return output_dir


@pytest.mark.parametrize("name", sorted(REPORTS.keys() - APPROXIMATE_QUERIES))
def test_report_on_stored_tables_matches_reference_sql(
    spark, books, stored_reports, name
):
    report_df = spark.read.parquet(str(stored_reports / name))
    assert_same_rows(report_df, run_sql(books["odd"], load_definition(name)))


def test_every_report_is_a_named_query_and_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert REPORTS.keys() <= NAMED_QUERIES.keys()
    assert [name for name in NAMED_QUERIES if f"| `{name}` |" not in query_docs] == []


def test_estimates_and_scores_run_on_stored_tables(spark, stored_reports):
    for name in [*(REPORTS.keys() & APPROXIMATE_QUERIES), "churn_risk"]:
        assert not spark.read.parquet(str(stored_reports / name)).isEmpty()
