"""Entry point for ``python -m revload`` and for ``spark-submit``."""

import sys

from revload.cli import main

if __name__ == "__main__":
    sys.exit(main())
