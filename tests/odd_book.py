"""Generate a random dataset from small value pools so ties, nulls and edge cases are common.

All data is synthetic, including the deliberately malformed JSON and CSV.
"""

import random
from datetime import date, datetime, timedelta

from revload.schemas import ENTITIES
from tests.books import change, file_lines, parse_timestamp, number

# The last two IDs sort differently by code point than by UTF-16 code unit.
COMPANY_IDS = [*(f"C-{n}" for n in range(24)), "", "C-～", "C-\U0001f600"]
UNKNOWN_IDS = [None, "c-1", " C-2 ", "C-999"]
NAMES = [
    None,
    "-",
    "Ørn, Inc.",
    "ørn inc",
    'The "Q" Co',
    "ООО Мир",
    "ооо-мир",
    "A\\B",
    " Pad ",
]
INDUSTRIES = [
    None,
    "Retail",
    "Retail",
    "retail",
    "Retail ",
    "Bank",
    "Café, Bar",
    "Mining",
    "Zoo",
]
AMOUNTS = [None, 0, -20, 0.01, 10, 10, 20, 20, 30, 33.33, 400, 99_999_999.99]
HOURS = [None, None, 0, -1, -7.5, 0.01, 2, 2, 2, 5, 8, 24, 3.25, 11.11]
EDGE_DAYS = [date(2024, 2, 29), date(2026, 6, 30), date(2026, 7, 1), date(2026, 7, 31)]
EDGE_TIMES = [
    None,
    "1969-12-31 23:59:59.999999",
    "1970-01-01",
    "2025-12-31 23:59:59.999999",
    "2026-01-01",
    "2026-06-23",
    "2026-06-30 23:59:24",
    "2026-07-01",
    "2031-05-05",
    "9999-12-30",
]
PRIORITIES = ['"High"'] * 5 + [
    '"Medium"',
    '"Low"',
    '"Low"',
    '"high"',
    '" Low "',
    "1",
    "null",
]
EDGE_TELEMETRY = [
    None,
    "",
    "  ",
    "{}",
    "null",
    '[{"priority": "High"}]',
    '{"browser": "Wren", "priority": "High"',
    '{"priority": "High", "tags": [1, ',
    '{"Priority": "LOW"}',
    '{"client": {"priority": "Medium"}, "os": true}',
    ' { "priority" : "\\u0048igh" , "browser" : "N\\u00e9" } ',
    "priority=highest; PRIORITY: 'medium'",
    '{"unparsed": "x", "priority": "Low"}',
]


def make_edge_case_tables(seed):
    """Generate rows for all extract tables, skewed so one company has a third of the records."""
    draw = random.Random(seed)
    tables = {}
    for entity, make_record, size in zip(
        ENTITIES,
        (_random_company, _random_subscription, _random_ticket),
        (60, 130, 1500),
    ):
        tables[entity.raw_table] = _add_duplicates(
            draw, [make_record(draw, size) for _ in range(size)]
        )
        changes = [change(7 * n, make_record(draw, size)) for n in range(size // 6)]
        tables[entity.changes_table] = _add_duplicates(draw, changes)
        tables[entity.lines_table] = _make_csv_files(
            entity, [make_record(draw, size) for _ in range(size)]
        )
    tables["company_updates"].append(change(-5, ("C-999", "New", None, "Bank")))
    tables["product_usage"] = _add_duplicates(
        draw, [_random_usage(draw, n) for n in range(900)]
    )
    return tables


def _random_company(draw, size):
    name = (
        draw.choice(NAMES)
        if draw.random() < 0.3
        else f"Firm {draw.randrange(2 * size)}"
    )
    created_at = parse_timestamp(
        draw.choice([None, "2024-01-01", "2024-01-01", "2025-03-04 05:06:07"])
    )
    return draw.choice(COMPANY_IDS), name, created_at, draw.choice(INDUSTRIES)


def _random_subscription(draw, size):
    start_date = date(
        draw.choice([2024, 2025, 2026]), draw.randint(1, 9), draw.choice([1, 1, 1, 15])
    )
    month_end = (start_date + timedelta(31 * draw.randint(1, 8))).replace(
        day=1
    ) - timedelta(1)
    end_dates = [
        None,
        *[month_end] * 5,
        start_date,
        start_date - timedelta(3),
        draw.choice(EDGE_DAYS),
    ]
    return (
        f"S-{draw.randrange(size)}",
        _random_company_id(draw),
        draw.choice([None, "Base", "Base", "base", "Plus"]),
        number(draw.choice(AMOUNTS)),
        draw.choice([None, "active", "Active", "cancelled", "cancelled ", "paused"]),
        draw.choice([None, draw.choice(EDGE_DAYS), *[start_date] * 14]),
        draw.choice(end_dates),
    )


def _random_ticket(draw, size):
    typical_time = datetime(2023, 11, 1) + timedelta(hours=draw.randrange(24 * 1000))
    browser = draw.choice(["Wren", "wren", "Kite"])
    os_json = draw.choice(['"Slate"', "null"])
    telemetry = f'{{"browser": "{browser}", "os": {os_json}, "priority": {draw.choice(PRIORITIES)}}}'
    return (
        f"T-{draw.randrange(3 * size) if draw.random() < 0.9 else 0}",
        _random_company_id(draw),
        parse_timestamp(
            draw.choice(EDGE_TIMES) if draw.random() < 0.15 else str(typical_time)
        ),
        number(draw.choice(HOURS) if draw.random() < 0.99 else 99_999_999.99),
        draw.choice([None, "open", "OPEN", "solved", "solved", "Solved", "pending"]),
        draw.choice(EDGE_TELEMETRY) if draw.random() < 0.2 else telemetry,
    )


def _random_usage(draw, usage_id):
    month = date(draw.choice([2024, 2025, 2026]), draw.randint(1, 12), 1)
    return (
        usage_id,
        _random_company_id(draw),
        draw.choice([None, 1, 1, 2]),
        draw.choice([None, date(1970, 1, 1), draw.choice(EDGE_DAYS), *[month] * 9]),
        draw.choice([None, 0, 3, 3, 10, 2**31 - 1]),
        draw.choice([None, -1, 0, 2, 3, 4]),
        draw.choice([None, -5, 40, 2**31 - 1]),
    )


def _random_company_id(draw):
    return draw.choice([*COMPANY_IDS[:1] * 15, *COMPANY_IDS, *UNKNOWN_IDS])


def _add_duplicates(draw, rows):
    rows = rows + draw.choices(rows, k=len(rows) // 8)
    return draw.sample(rows, len(rows))


def _make_csv_files(entity, records):
    header = ",".join(entity.columns)
    valid_lines = [",".join(map(_format_csv_field, record)) for record in records]
    empty_fields = [""] * len(entity.columns)
    edge_case_lines = [
        ",".join([*empty_fields[:position], value, *empty_fields[position + 1 :]])
        for position in range(len(empty_fields))
        for value in (
            "2025-02-29",
            "2025-02-29 10:00:00",
            "2025-1-5",
            "123456789.00",
            " 1",
            "1e2",
        )
    ]
    return [
        *file_lines(
            "good 1.csv",
            header + "\r",
            *[line + "\r" for line in valid_lines[0::3]],
            "\r",
        ),
        *file_lines(
            "good 2.csv",
            header,
            "",
            *valid_lines[1::3],
            valid_lines[1],
            ",".join(['""', *empty_fields[1:]]),
        ),
        *file_lines("header only.csv", header),
        *file_lines("bad values.csv", header, *valid_lines[2::3], *edge_case_lines),
        *file_lines(
            "ragged.csv",
            header,
            valid_lines[0],
            valid_lines[1] + ",",
            "x,y",
            " ",
            header,
        ),
        *file_lines(
            "swapped.csv", ",".join(reversed(entity.columns)), valid_lines[0], "", "x"
        ),
        *file_lines("no header.csv", *valid_lines[:2]),
        *file_lines("late header.csv", "", header, valid_lines[0]),
        *file_lines("no first line.csv", header, valid_lines[0])[1:],
    ]


def _format_csv_field(value):
    if isinstance(value, datetime):
        return f"{value:%Y-%m-%d %H:%M:%S}"
    text = "" if value is None else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text
