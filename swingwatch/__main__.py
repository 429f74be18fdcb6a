"""CLI entry point for ``python -m swingwatch`` and ``spark-submit``."""

from swingwatch.cli import main

if __name__ == "__main__":
    main()
