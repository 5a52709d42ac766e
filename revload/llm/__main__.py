"""Entry point for ``python -m revload.llm`` and for ``spark-submit``."""

from revload.llm.cli import main

if __name__ == "__main__":
    main()
