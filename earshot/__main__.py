"""CLI entry point. Run with ``python -m earshot`` or pass this file to ``spark-submit``."""

from earshot.cli import main

main()
