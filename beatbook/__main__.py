"""CLI entry point for ``python -m beatbook`` and ``spark-submit``."""

from beatbook.cli import main

if __name__ == "__main__":
    main()
