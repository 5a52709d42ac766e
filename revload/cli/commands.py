"""CLI command handlers. Handlers that run checks return an exit status."""

import sys
from argparse import Namespace
from collections.abc import Collection

from pyspark.sql import DataFrame, Row

from revload.models.store import retired_model_folders
from revload.plans import (
    bronze,
    engagement,
    gold,
    purge,
    rebuild,
    refresh,
    silver,
    star,
    upsert,
)
from revload.quality import profile, reconciliation, validation
from revload.registry import MODELS, REPORTS, STREAMS, JobContext
from revload.schemas import ENTITIES, Entity
from revload.session import get_session
from revload.sources import extracts, landing
from revload.sources.extracts import Feeds
from revload.sources.lakehouse import Lakehouse
from revload.streaming.inbox import process_available_input, read_inbox

EXIT_CHECK_FAILED = 1


def audit_files(args: Namespace) -> int:
    """Report which CSV files would be rejected, without loading any."""
    rejected_df = profile.audit_landing(_read_all_lines(args)).filter("NOT loadable")
    return EXIT_CHECK_FAILED if _print_rejected_files(rejected_df) else 0


def load_bronze(args: Namespace) -> None:
    """Load CSV files into the bronze tables."""
    lake = _get_lakehouse(args)
    for entity in _get_selected_entities(args):
        skip_files = (
            bronze.list_ingested_files(lake, entity) if args.mode == "append" else ()
        )
        lines_df = _read_lines(args, entity, skip_files)
        if args.mode == "salvage":
            salvage_result = bronze.salvage_lines(lake, entity, lines_df)
            print(
                f"{salvage_result.table.name}: {salvage_result.rows_loaded} rows loaded"
            )
            print(
                f"{salvage_result.quarantine.name}: {salvage_result.lines_quarantined} lines set aside"
            )
        else:
            load_fn = (
                bronze.append_new_files if args.mode == "append" else bronze.load_files
            )
            load_result = load_fn(lake, entity, lines_df)
            print(
                f"{load_result.table.name}: {load_result.rows_loaded} rows from {load_result.files_loaded} files"
            )
            _print_rejected_files(load_result.refused_files())


def build_silver(args: Namespace) -> None:
    """Build the four silver tables from bronze."""
    _print_row_counts(
        silver.write_layer(
            _get_lakehouse(args),
            _read_raw_feeds(args),
            args.as_of,
            _get_calendar_limits(args),
        )
    )
    _warn_about_calendar(args)


def build_gold(args: Namespace) -> None:
    """Build the company-month fact table from silver."""
    layout = {"buckets": args.buckets, "by_month": args.by_month}
    state = gold.store_fact(_get_lakehouse(args), args.as_of, args.rules, **layout)
    _print_row_counts({gold.FACT_TABLE: state.rows})


def publish_star(args: Namespace) -> None:
    """Publish the stored fact table as a star schema with two dimensions and a narrow fact."""
    ctx = JobContext(_get_lakehouse(args))
    buckets = gold.fact_table(ctx.lake).stored_state().buckets
    _print_row_counts(star.publish_star(ctx.lake, ctx.silver, ctx.fact, buckets))


def validate(args: Namespace) -> int:
    """Run all data quality checks on the selected layers; exit non-zero if any fail."""
    raw_feeds = _read_raw_feeds(args) if args.dumps or args.raw_tables else None
    checks = validation.validate_layers(
        _get_lakehouse(args), args.as_of, args.layers, raw_feeds
    ).collect()
    _print_checks(checks)
    return 0 if all(check.passed for check in checks) else EXIT_CHECK_FAILED


def rebuild_all(args: Namespace) -> None:
    """Rebuild bronze, silver and gold from CSV files, and print the check results."""
    result = rebuild.rebuild_all(
        _get_lakehouse(args),
        _read_all_lines(args),
        args.as_of,
        _get_build_options(args),
    )
    _print_row_counts(result.rows)
    for load_result in result.loads.values():
        _print_rejected_files(load_result.refused_files())
    _print_checks(result.checks)
    _warn_about_calendar(args)


def resume(args: Namespace) -> None:
    """Build silver and gold; rerun the same command to resume an interrupted run."""
    lake = _get_lakehouse(args)
    raw_feeds = _read_raw_feeds(args)
    states = rebuild.resumable_rebuild(
        lake, raw_feeds, args.as_of, args.label, _get_build_options(args)
    )
    for name, state in states.items():
        print(f"{name}: {state.rows} rows, finished in run {state.notes['run']}")
    _warn_about_calendar(args)


def publish(args: Namespace) -> None:
    """Build silver and gold, and show what readers now see by path and by catalog name."""
    _write_or_show(
        rebuild.republish(
            _get_lakehouse(args),
            _read_raw_feeds(args),
            args.as_of,
            _get_build_options(args),
        ),
        args,
    )
    _warn_about_calendar(args)


def build_engagement(args: Namespace) -> None:
    """Build the engagement fact table from product usage, and quarantine invalid records."""
    ctx = JobContext(_get_lakehouse(args), given_as_of=args.as_of)
    usage_df = extracts.read_usage(ctx.lake.spark, args.usage)
    _print_row_counts(
        engagement.write_engagement(ctx.lake, ctx.silver, ctx.fact, usage_df, ctx.as_of)
    )


def purge_companies(args: Namespace) -> int:
    """Purge long-churned companies from silver and the fact table; fail while old files remain."""
    result = purge.purge(_get_lakehouse(args), args.cutoff)
    _write_or_show(result.summary, args)
    for folder in result.folders_to_expire:
        print(f"still to be expired: {folder}")
    return EXIT_CHECK_FAILED if result.folders_to_expire else 0


def merge_changes(args: Namespace) -> None:
    """Merge change feeds into silver without refreshing gold."""
    lake = _get_lakehouse(args)
    for entity in _get_selected_entities(args):
        changes_df = extracts.read_changes(lake.spark, args.changes, entity)
        _print_row_counts(
            {entity.name: upsert.merge_feed(lake, entity, changes_df).rows}
        )


def refresh_gold(args: Namespace) -> None:
    """Merge the three change feeds and refresh the stored fact table to a new as-of date."""
    lake = _get_lakehouse(args)
    changes = extracts.read_all_changes(lake.spark, args.changes)
    _print_row_counts(
        {gold.FACT_TABLE: refresh.refresh(lake, changes, args.as_of).rows}
    )
    _warn_about_calendar(args)


def preview_refresh(args: Namespace) -> None:
    """Show which reported months a refresh would restate, without modifying any table."""
    lake = _get_lakehouse(args)
    changes = extracts.read_all_changes(lake.spark, args.changes)
    _write_or_show(refresh.stored_restatements(lake, changes, args.as_of), args)


def report(args: Namespace) -> None:
    """Run a report or an audit on the stored tables."""
    ctx = JobContext(
        _get_lakehouse(args),
        dumps=args.dumps,
        given_as_of=args.as_of,
        threshold=args.threshold,
        unit_cost=args.unit_cost,
        change_feeds=args.changes,
        raw_tables=args.raw_tables,
        fact_table=args.fact_table,
    )
    _write_or_show(REPORTS[args.report](ctx), args)


def run_sql(args: Namespace) -> None:
    """Run a Spark SQL query on the stored tables, such as gold.company_monthly_metrics."""
    lake = _get_lakehouse(args)
    lake.register_tables()
    _write_or_show(lake.spark.sql(args.query), args)


def train(args: Namespace) -> None:
    """Train a model, save it and show its evaluation metrics."""
    ctx = JobContext(_get_lakehouse(args), given_as_of=args.as_of)
    model = MODELS[args.model]
    model.train(ctx.lake, model.table(ctx), ctx.as_of)
    ctx.lake.model(args.model).read().show(truncate=False)


def score(args: Namespace) -> None:
    """Score the stored tables with a saved model."""
    ctx = JobContext(_get_lakehouse(args), given_as_of=args.as_of)
    model = MODELS[args.model]
    _write_or_show(model.score(ctx.lake, model.table(ctx), ctx.as_of), args)


def stream(args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    ctx = JobContext(
        _get_lakehouse(args), given_as_of=args.as_of, threshold=args.threshold
    )
    stream_spec = STREAMS[args.job]
    stream_df = read_inbox(
        ctx.lake.spark, args.inbox, stream_spec.schema, args.files_per_batch
    )
    writer = stream_spec.job(ctx, stream_df)
    if args.every:
        writer.trigger(processingTime=args.every).start().awaitTermination()
    else:
        process_available_input(writer)


def show_live(args: Namespace) -> None:
    """Show the current output of a streaming job."""
    _write_or_show(
        STREAMS[args.job].result(
            JobContext(_get_lakehouse(args), given_as_of=args.as_of)
        ),
        args,
    )


def list_tables(args: Namespace) -> None:
    """Register all stored tables in the catalog, and list their row counts and locations."""
    for name, table in _get_lakehouse(args).register_tables().items():
        print(f"{name}: {table.stored_state().rows} rows in {table.folder.uri}")


def list_unused(args: Namespace) -> None:
    """List directories no longer referenced by any table or model. Nothing is deleted."""
    lake = _get_lakehouse(args)
    retired_folders = [
        folder for name in MODELS for folder in retired_model_folders(lake, name)
    ]
    for folder in [*lake.unused_folders(), *retired_folders]:
        print(folder)


def _get_lakehouse(args: Namespace) -> Lakehouse:
    return Lakehouse(get_session(), args.lakehouse, args.prefix, args.format)


def _read_raw_feeds(args: Namespace) -> Feeds:
    return JobContext(_get_lakehouse(args), args.dumps, raw_tables=args.raw_tables).raw


def _get_calendar_limits(args: Namespace) -> silver.CalendarLimits:
    return silver.CalendarLimits(args.first_month, args.months_ahead)


def _get_build_options(args: Namespace) -> rebuild.BuildOptions:
    return rebuild.BuildOptions(
        _get_calendar_limits(args), args.rules, args.buckets, args.by_month
    )


def _get_selected_entities(args: Namespace) -> list[Entity]:
    return [entity for entity in ENTITIES if not args.only or entity.name in args.only]


def _read_lines(
    args: Namespace, entity: Entity, skip_files: Collection[str] = ()
) -> DataFrame:
    if args.lines:
        return extracts.read_lines(get_session(), args.lines, entity)
    return landing.read_landing_lines(get_session(), args.source, entity, skip_files)


def _read_all_lines(args: Namespace) -> Feeds:
    return Feeds(*(_read_lines(args, entity) for entity in ENTITIES))


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        options = {"header": True, "escape": '"'} if args.output_format == "csv" else {}
        df.write.save(args.output, args.output_format, **options)
    else:
        df.show(args.rows, truncate=False)


def _warn_about_calendar(args: Namespace) -> None:
    for warning in reconciliation.calendar_warnings(
        silver.read_layer(_get_lakehouse(args)), args.as_of
    ):
        print(f"revload: {warning}", file=sys.stderr)


def _print_row_counts(row_counts: dict[str, int]) -> None:
    for name, count in row_counts.items():
        print(f"{name}: {count} rows")


def _print_rejected_files(rejected_df: DataFrame) -> int:
    """Print the rejected files, fetching one partition at a time, and return the file count."""
    count = 0
    for count, row in enumerate(rejected_df.toLocalIterator(), start=1):
        details = (
            f"{row.bad_records} bad records, the first on line {row.first_bad_line}"
        )
        print(
            f"refused {row.source_file}: {details if row.header_ok else 'wrong header'}"
        )
    return count


def _print_checks(checks: list[Row]) -> None:
    for check in checks:
        status = "ok" if check.passed else f"FAILED by {check.violations}"
        print(
            f"{check.table_name} {check.check_name} ({check.rows_checked} rows): {status}"
        )
