"""CLI entry point for ``python -m rollwatch`` and ``spark-submit``."""

from rollwatch.cli import main

if __name__ == "__main__":
    main()
