"""Command-line interface: ``python -m revload <command> --help``."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from revload.cli.arguments import build_parser
from revload.cli.commands import run_sql
from revload.sources.lakehouse import MissingTableError, UnsuitableTableError

EXIT_USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("revload").setLevel(
        logging.INFO if args.verbose else logging.ERROR
    )
    try:
        return args.run(args) or 0
    except (FileNotFoundError, MissingTableError, UnsuitableTableError) as error:
        message = str(error)
    except AnalysisException as error:
        is_path_error = error.getCondition() in (
            "PATH_NOT_FOUND",
            "PATH_ALREADY_EXISTS",
        )
        if not is_path_error and args.run is not run_sql:
            raise
        message = str(error).strip().splitlines()[0]
    print(f"revload: {message}", file=sys.stderr)
    return EXIT_USAGE_ERROR
