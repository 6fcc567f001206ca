"""CLI entry point for ``python -m rosterflow`` and ``spark-submit``."""

from rosterflow.cli import main

main()
