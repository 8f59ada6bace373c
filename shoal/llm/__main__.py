"""Entry point for the corpus CLI. Run with ``python -m shoal.llm`` or pass this script to ``spark-submit``."""

from shoal.llm.cli import main

if __name__ == "__main__":
    main()
