"""Tests for purging long-inactive companies from lakehouse tables."""

import pytest

from revload.cli import main
from revload.plans import gold, purge, silver
from revload.sources.lakehouse import Lakehouse
from tests.books import JUNE, company, parse_date, dumps, subscription, ticket
from tests.results import collect_sorted_rows

CUTOFF = parse_date("2024-07-01")

SOURCE_TABLES = {
    "companies": [
        *[
            company(company_id, created="2024-06-30 23:59:59")
            for company_id in ("gone", "idle", "ends", "asks")
        ],
        company("open", created="2023-01-01"),
        company("new", created="2024-07-01"),
        company("undated", created=None),
    ],
    "subscriptions": [
        *[subscription("S-1", "gone", 5, "2024-06-01", "2024-06-30")] * 2,
        subscription("S-2", "ends", 5, "2024-06-01", "2024-07-01"),
        subscription("S-3", "open", 5, "2024-06-01", status="cancelled"),
        subscription("S-4", "unknown", 5, "2024-06-01", "2024-06-02"),
    ],
    "tickets": [
        ticket("T-1", "gone", "2024-06-30 23:59:59"),
        ticket("T-2", "gone", None),
        ticket("T-3", "asks", "2024-07-01"),
        ticket("T-4", None, "2023-01-01"),
    ],
}


def populated_lake(spark, lake):
    silver.write_layer(lake, dumps(spark, **SOURCE_TABLES), JUNE)
    gold.store_fact(lake, JUNE)
    return lake


def test_purge_physically_deletes_rows_in_scratch_lakehouse(spark):
    lake = populated_lake(spark, Lakehouse.scratch(spark))
    result = purge.purge(lake, CUTOFF)
    assert collect_sorted_rows(result.summary) == [
        ("companies", 2, 5, 5),
        ("company_monthly_metrics", 50, 125, 5),
        ("subscriptions", 2, 3, 3),
        ("support_tickets", 2, 2, 1),
    ]
    assert result.folders_to_expire == lake.unused_folders() == []


@pytest.mark.parametrize("write", [2, 5])
def test_interrupted_purge_completes_on_rerun(spark, lake, stopped_at, capsys, write):
    populated_lake(spark, lake)
    with stopped_at(write):
        purge.purge(lake, CUTOFF)
    result = purge.purge(lake, CUTOFF)
    assert [
        retained_count
        for _, _, retained_count, _ in collect_sorted_rows(result.summary)
    ] == [5, 125, 3, 2]
    assert collect_sorted_rows(lake.silver(purge.ERASED_COMPANIES_TABLE).read()) == [
        ("gone", CUTOFF),
        ("idle", CUTOFF),
    ]
    assert sorted(result.folders_to_expire) == sorted(lake.unused_folders()) != []

    states = {name: table.state() for name, table in lake.register_tables().items()}
    lakehouse_args = ["--lakehouse", lake.root.uri, "--prefix", lake.prefix]
    assert main(["purge", "--cutoff", "2024-07-01", *lakehouse_args]) == 1
    assert capsys.readouterr().out.count("still to be expired") == len(
        result.folders_to_expire
    )
    assert {
        name: table.state() for name, table in lake.register_tables().items()
    } == states
