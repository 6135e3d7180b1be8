"""CLI entry point for the corpus jobs: ``python -m riskflow.llm``."""

from riskflow.cli import main
from riskflow.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
