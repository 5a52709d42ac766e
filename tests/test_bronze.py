"""Tests for bronze CSV ingestion. All data is synthetic, and some is deliberately malformed."""

import gzip

import pytest

from revload.plans import bronze
from revload.schemas import COMPANIES, LINES_SCHEMA, SUBSCRIPTIONS, TICKETS
from revload.sources.landing import read_landing_lines
from revload.sources.strict_csv import parse_lines
from tests.books import file_lines, make_df, parse_timestamp, number
from tests.results import sort_rows, collect_sorted_rows

HEADER = ",".join(TICKETS.columns)


def make_ticket_line(ticket_id, created_at="2026-03-01 09:00:00", hours="1.50"):
    return f"{ticket_id},C-1,{created_at},{hours},solved,"


VALID_FILE = file_lines(
    "good.csv",
    HEADER + "\r",
    make_ticket_line("T-1") + "\r",
    "\r",
    make_ticket_line("T-1"),
)
LATER_FILE = file_lines("later.csv", HEADER, make_ticket_line("T-2"))
MALFORMED_FILE = file_lines(
    "damaged.csv",
    HEADER,
    make_ticket_line("T-3"),
    make_ticket_line("T-4", hours="soon"),
    "T-5",
)
HEADERLESS_FILE = file_lines(
    "headless.csv", make_ticket_line("T-6"), "", make_ticket_line("T-7")
)


def lines(spark, *files):
    return make_df(spark, LINES_SCHEMA, [line for file in files for line in file])


def parse_texts(spark, entity, texts):
    return parse_lines(lines(spark, file_lines("f", *texts)), entity).orderBy("line_no")


def read_bronze_tickets(lake):
    return collect_sorted_rows(
        lake.bronze(TICKETS.raw_table).read().select("source_file", "ticket_id")
    )


def test_preserves_string_values(spark):
    expected_names = {
        " padded ": " padded ",
        '"Lark, Finch"': "Lark, Finch",
        '"The ""Q"" Co"': 'The "Q" Co',
        '""""': '"',
        "back\\slash": "back\\slash",
        '"ends in \\"': "ends in \\",
        "null": "null",
        "#1 Ørn 株式会社": "#1 Ørn 株式会社",
        "x" * 200_000: "x" * 200_000,
        '""': None,
        "": None,
    }
    parsed_df = parse_texts(
        spark, COMPANIES, [f"{raw},{raw},,{raw}\r" for raw in expected_names]
    )
    assert parsed_df.select(
        "company_id", "company_name", "industry", "fault"
    ).collect() == [(name, name, name, None) for name in expected_names.values()]


def test_reports_first_parse_error_per_line(spark):
    expected_errors = {
        make_ticket_line("T", "2024-02-29 23:59:59", "-99999999.99"): None,
        make_ticket_line("T", "", ""): None,
        make_ticket_line("T")[:-1]: "field_count",
        make_ticket_line("T", hours="x") + ",": "field_count",
        "," * 30_000: "field_count",
        " ": "field_count",
        make_ticket_line("T", "2025-02-29 10:00:00", "x"): "bad_timestamp",
        make_ticket_line("T", "2025-02-01"): "bad_timestamp",
        make_ticket_line("T", "2025-02-01 24:00:00"): "bad_timestamp",
        make_ticket_line("T", "2025-02-01T10:00:00"): "bad_timestamp",
        make_ticket_line("T", hours="100000000"): "bad_hours",
        make_ticket_line("T", hours="NaN"): "bad_hours",
        make_ticket_line("T", hours='"1,5"'): "bad_hours",
    }
    parsed_df = parse_texts(spark, TICKETS, expected_errors).select(
        "line_text", "fault"
    )
    assert dict(parsed_df.collect()) == expected_errors


def test_casts_values_to_schema_types(spark):
    ticket_df = parse_texts(spark, TICKETS, [make_ticket_line("T")]).select(
        "created_at", "resolution_time_hours"
    )
    assert collect_sorted_rows(ticket_df) == [
        (parse_timestamp("2026-03-01 09:00:00"), number("1.50"))
    ]
    date_pairs = ["2026-03-01,2025-01-01", "2026-3-01,", ",2026-04-31"]
    parsed_df = parse_texts(
        spark, SUBSCRIPTIONS, [f"S,C,Base,-5,active,{pair}" for pair in date_pairs]
    )
    assert [row.fault for row in parsed_df.collect()] == [None, "bad_date", "bad_date"]


def test_decimals_accept_scientific_notation_and_round_half_away_from_zero(spark):
    expected_amounts = {
        "1e2": "100.00",
        "1.5E1": "15.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999999999999999999999999999": "1.00",
        "5e-9999": "0.00",
        "99999999.994": "99999999.99",
        "99999999.995": None,
        "1e9999": None,
        "1e": None,
    }
    parsed_df = parse_texts(
        spark, SUBSCRIPTIONS, [f"S,C,Base,{raw},,," for raw in expected_amounts]
    )
    assert parsed_df.select("monthly_amount", "fault").collect() == [
        (number(amount), None if amount else "bad_amount")
        for amount in expected_amounts.values()
    ]


def test_file_is_fully_loaded_or_reported_as_rejected(spark, lake, caplog):
    input_df = lines(
        spark,
        VALID_FILE,
        MALFORMED_FILE,
        HEADERLESS_FILE,
        file_lines("quiet.csv", HEADER),
    )
    result = bronze.load_files(lake, TICKETS, input_df)

    assert (result.rows_loaded, result.files_loaded, result.files_refused) == (2, 2, 2)
    assert read_bronze_tickets(lake) == [("good.csv", "T-1")] * 2
    assert result.table.read().columns == [
        *TICKETS.columns,
        "ingestion_timestamp",
        "source_file",
    ]
    assert collect_sorted_rows(result.refused_files()) == [
        ("damaged.csv", True, 3, 2, 3),
        ("headless.csv", False, 1, 0, None),
    ]
    assert (
        "refused damaged.csv" in caplog.text and "refused headless.csv" in caplog.text
    )


def test_reports_all_rejected_files_without_truncation(spark, lake, caplog):
    malformed_lines = [
        (f"{n}.csv", *line[1:]) for n in range(60) for line in MALFORMED_FILE
    ]
    result = bronze.load_files(lake, TICKETS, lines(spark, LATER_FILE, malformed_lines))
    assert read_bronze_tickets(lake) == [("later.csv", "T-2")]
    assert caplog.text.count(" refused ") == 60
    assert result.files_refused == result.refused_files().count() == 60


def test_feed_without_valid_files_leaves_empty_table(spark, lake):
    bronze.load_files(lake, TICKETS, lines(spark, VALID_FILE))
    assert (
        bronze.load_files(lake, TICKETS, lines(spark, MALFORMED_FILE)).rows_loaded == 0
    )
    assert read_bronze_tickets(lake) == []


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_retrying_interrupted_append_ingests_each_file_once(
    spark, lake, stopped_at, after
):
    table = bronze.append_new_files(lake, TICKETS, lines(spark, VALID_FILE)).table
    initial_rows = collect_sorted_rows(table.read())
    input_df = lines(spark, VALID_FILE, LATER_FILE, MALFORMED_FILE)
    with stopped_at(2, after):
        bronze.append_new_files(lake, TICKETS, input_df)
    bronze.append_new_files(lake, TICKETS, input_df)

    assert read_bronze_tickets(lake) == [
        ("good.csv", "T-1"),
        ("good.csv", "T-1"),
        ("later.csv", "T-2"),
    ]
    assert (
        collect_sorted_rows(table.read().filter("source_file = 'good.csv'"))
        == initial_rows
    )


def test_rejected_file_is_appended_once_fixed(spark, lake):
    bronze.append_new_files(lake, TICKETS, lines(spark, MALFORMED_FILE))
    bronze.append_new_files(lake, TICKETS, lines(spark, MALFORMED_FILE[:2]))
    assert read_bronze_tickets(lake) == [("damaged.csv", "T-3")]


def test_salvage_either_loads_or_quarantines_each_record(spark, lake):
    result = bronze.salvage_lines(
        lake, TICKETS, lines(spark, LATER_FILE, MALFORMED_FILE, HEADERLESS_FILE)
    )
    assert (result.rows_loaded, result.lines_quarantined) == (2, 4)
    assert read_bronze_tickets(lake) == [("damaged.csv", "T-3"), ("later.csv", "T-2")]
    assert collect_sorted_rows(result.quarantine.read().drop("line_text")) == [
        ("damaged.csv", 3, "bad_hours"),
        ("damaged.csv", 4, "field_count"),
        ("headless.csv", 1, "bad_header"),
        ("headless.csv", 3, "bad_header"),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", 2_000)
    settings("spark.sql.files.openCostInBytes", 1)
    (tmp_path / "raw_support_tickets/2026").mkdir(parents=True)
    files = {
        "raw_support_tickets [1]+%.csv": [
            f"{make_ticket_line(n)}\r" if n % 7 else "" for n in range(1, 400)
        ],
        "raw_support_tickets/2026/long.csv": [
            HEADER,
            "x" * 7_000,
            make_ticket_line("T-1"),
        ],
        "raw_support_tickets/2026/packed.csv.gz": [HEADER, make_ticket_line("T-2")],
    }
    for name, texts in files.items():
        content = "\n".join([*texts, "no line feed at the end"]).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (tmp_path / "raw_companies.csv").write_text("another feed")

    assert collect_sorted_rows(
        read_landing_lines(spark, str(tmp_path), TICKETS)
    ) == sort_rows(
        line
        for name, texts in files.items()
        for line in file_lines(
            f"file:{tmp_path / name}", *texts, "no line feed at the end"
        )
    )


def test_reads_empty_file_as_blank_line_and_ignores_skipped_or_hidden_files(
    spark, tmp_path
):
    feed_dir = tmp_path / "raw_companies"
    feed_dir.mkdir()
    files = {"new": b"line", "old": b"x", "_log": b"x", "empty": b""}
    files["empty.gz"] = gzip.compress(b"")
    for name, content in files.items():
        (feed_dir / name).write_bytes(content)
    assert collect_sorted_rows(
        read_landing_lines(spark, str(tmp_path), COMPANIES, [f"file:{feed_dir}/old"])
    ) == [
        (f"file:{feed_dir}/{name}", 1, text)
        for name, text in [("empty", ""), ("empty.gz", ""), ("new", "line")]
    ]
