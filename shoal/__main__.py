"""CLI entry point for ``python -m shoal`` and ``spark-submit``."""

from shoal.cli import main

if __name__ == "__main__":
    main()
