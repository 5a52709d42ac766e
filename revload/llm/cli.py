"""Command-line interface for the corpus operators: ``python -m revload.llm <job> --help``."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from revload.llm import queries
from revload.session import get_session
from revload.sources.folders import Folder

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "toxicity": queries.toxicity_scores,
    "encode": queries.sentencepiece_round_trip,
    "fingerprints": queries.fingerprints,
    "token-counts": queries.token_counts,
    "language-model": queries.language_model_scores,
    "near-duplicates": queries.near_duplicate_classes,
    "personal-data": queries.personal_data_spans,
    "mix": queries.source_mix,
    "licences": queries.licence_matches,
    "neighbours": queries.nearest_embeddings,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m revload.llm")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in JOBS.items():
        _configure_parser(subparsers.add_parser(name, help=job.__doc__), job)
    _run(parser, argv)


def run_job(job: Job, argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run a single job as a standalone script."""
    parser = argparse.ArgumentParser()
    _configure_parser(parser, job)
    _run(parser, argv)


def _configure_parser(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.description = job.__doc__
    parser.add_argument(
        "corpus", help="folder with documents, labels or embeddings as Parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    parser.set_defaults(job=job)


def _run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the job, validating paths first because most jobs run for a long time before writing."""
    args = parser.parse_args(argv)
    spark = get_session()
    if not Folder(spark, args.corpus).exists():
        parser.error(f"{args.corpus} does not exist")
    if Folder(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    args.job(spark, args.corpus).write.parquet(args.output)
