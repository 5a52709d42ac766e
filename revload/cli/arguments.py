"""Argument definitions for the CLI subcommands."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date
from decimal import Decimal

from revload.cli import commands
from revload.functions.ratios import TOXIC_THRESHOLD, UNIT_COST
from revload.plans.gold import LEGACY_RULES, STANDARD_RULES
from revload.quality.validation import LAYERS
from revload.registry import MODELS, REPORTS, STREAMS
from revload.schemas import ENTITIES


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="revload",
        epilog="Exit status: 0 on success, 1 if a check fails, 2 for a wrong call or missing input",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *arg_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("--verbose", action="store_true", help="log each step")
        for add_group in arg_groups:
            add_group(subparser)
        return subparser

    add_command("audit", commands.audit_files, _add_csv_source_args)
    add_command(
        "bronze",
        commands.load_bronze,
        _add_lakehouse_args,
        _add_csv_source_args,
        _add_feed_filter_arg,
    ).add_argument(
        "--mode",
        choices=["overwrite", "append", "salvage"],
        default="overwrite",
        help="append skips files that are stored; salvage refuses lines instead of whole files",
    )
    add_command(
        "silver",
        commands.build_silver,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_dump_args,
        _add_calendar_args,
    )
    add_command(
        "gold", commands.build_gold, _add_lakehouse_args, _add_as_of_arg, _add_fact_args
    )
    add_command("star", commands.publish_star, _add_lakehouse_args)
    add_command(
        "validate",
        commands.validate,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_dump_args,
    ).add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)
    add_command(
        "rebuild",
        commands.rebuild_all,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_csv_source_args,
        _add_calendar_args,
        _add_fact_args,
    )
    add_command(
        "resume",
        commands.resume,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_dump_args,
        _add_calendar_args,
        _add_fact_args,
    ).add_argument(
        "--label",
        required=True,
        help="names this rebuild; take a new one for new bronze data",
    )
    add_command(
        "publish",
        commands.publish,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_dump_args,
        _add_calendar_args,
        _add_fact_args,
        _add_output_args,
    )
    add_command(
        "engagement",
        commands.build_engagement,
        _add_lakehouse_args,
        _add_optional_as_of_arg,
    ).add_argument(
        "--usage", required=True, help="folder with the Parquet table product_usage"
    )
    add_command(
        "purge", commands.purge_companies, _add_lakehouse_args, _add_output_args
    ).add_argument(
        "--cutoff",
        required=True,
        type=date.fromisoformat,
        help="erase companies gone by this day",
    )
    add_command(
        "merge",
        commands.merge_changes,
        _add_lakehouse_args,
        _add_change_feed_args,
        _add_feed_filter_arg,
    )
    add_command(
        "refresh",
        commands.refresh_gold,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_change_feed_args,
    )
    add_command(
        "restatements",
        commands.preview_refresh,
        _add_lakehouse_args,
        _add_as_of_arg,
        _add_change_feed_args,
        _add_output_args,
    )

    report_parser = add_command(
        "report",
        commands.report,
        _add_optional_as_of_arg,
        _add_dump_args,
        _add_toxic_args,
        _add_output_args,
    )
    _add_lakehouse_args(report_parser, default=".")
    report_parser.add_argument(
        "--fact-table", help="catalog table to use in place of the stored fact"
    )
    report_parser.add_argument(
        "report", choices=REPORTS, metavar="report", help=", ".join(REPORTS)
    )
    report_parser.add_argument(
        "--changes", help="folder of change feeds, for the reports on those"
    )
    report_parser.add_argument(
        "--unit-cost",
        type=_parse_factor,
        default=UNIT_COST,
        help="of one unit of load in toxic_segments and industry_lifetime_value",
    )
    add_command(
        "sql", commands.run_sql, _add_lakehouse_args, _add_output_args
    ).add_argument("query")
    train_parser = add_command(
        "train", commands.train, _add_lakehouse_args, _add_optional_as_of_arg
    )
    train_parser.add_argument("model", choices=MODELS)
    score_parser = add_command(
        "score",
        commands.score,
        _add_lakehouse_args,
        _add_optional_as_of_arg,
        _add_output_args,
    )
    score_parser.add_argument("model", choices=MODELS)

    stream_parser = add_command(
        "stream",
        commands.stream,
        _add_lakehouse_args,
        _add_optional_as_of_arg,
        _add_toxic_args,
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=1_000)
    stream_parser.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    live_parser = add_command(
        "live",
        commands.show_live,
        _add_lakehouse_args,
        _add_optional_as_of_arg,
        _add_output_args,
    )
    live_parser.add_argument("job", choices=STREAMS)

    add_command("tables", commands.list_tables, _add_lakehouse_args)
    add_command("unused", commands.list_unused, _add_lakehouse_args)
    return parser


def _add_lakehouse_args(parser: ArgumentParser, default: str | None = None) -> None:
    parser.add_argument(
        "--lakehouse",
        required=not default,
        default=default,
        help="root folder of the tables",
    )
    parser.add_argument(
        "--prefix", default="", help="put before the layer names in the catalog"
    )
    parser.add_argument("--format", default="parquet", choices=["parquet", "orc"])


def _add_csv_source_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", help="folder with raw_companies*, raw_subscriptions*, ... CSVs"
    )
    source_group.add_argument(
        "--lines", help="folder with the same CSV files as Parquet tables of lines"
    )


def _add_dump_args(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--dumps", help="folder of typed Parquet dumps to use in place of bronze"
    )
    source_group.add_argument(
        "--raw-tables",
        nargs=len(ENTITIES),
        metavar=tuple(entity.name.upper() for entity in ENTITIES),
        help="catalog tables to use in place of bronze",
    )


def _add_change_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--changes", required=True, help="folder of Parquet change feeds"
    )


def _add_feed_filter_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--only", nargs="+", choices=[entity.name for entity in ENTITIES]
    )


def _add_as_of_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )


def _add_optional_as_of_arg(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", type=date.fromisoformat, help="default: that of the stored fact"
    )


def _add_calendar_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first-month",
        type=date.fromisoformat,
        help="default: that of the first subscription",
    )
    parser.add_argument(
        "--months-ahead",
        type=int,
        help="end the calendar at most so long after --as-of",
    )


def _add_fact_args(parser: ArgumentParser) -> None:
    layout_group = parser.add_mutually_exclusive_group()
    layout_group.add_argument(
        "--buckets", type=int, help="store the fact in so many buckets by company"
    )
    layout_group.add_argument(
        "--by-month",
        action="store_true",
        help="store the fact by month, so that a refresh rewrites only the months that it reaches",
    )
    parser.add_argument(
        "--legacy-rules",
        dest="rules",
        action="store_const",
        const=LEGACY_RULES,
        default=STANDARD_RULES,
        help="count a missing priority as high, ignore rises from zero, drop falling months",
    )


def _add_toxic_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--threshold",
        type=_parse_factor,
        default=TOXIC_THRESHOLD,
        help="toxic share of revenue",
    )


def _add_output_args(parser: ArgumentParser) -> None:
    parser.add_argument("--output", help="new folder for the whole result")
    parser.add_argument(
        "--output-format",
        default="parquet",
        help="any that the session can write: csv, delta, ...",
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )


def _parse_factor(text: str) -> Decimal:
    if not 0 < float(text) < 1_000:
        raise ArgumentTypeError("expected a number between 0 and 1000, such as 0.30")
    return Decimal(text)
