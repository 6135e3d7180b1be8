"""CLI entry point for ``python -m riskflow`` and ``spark-submit``."""

from riskflow.cli import main

if __name__ == "__main__":
    main()
