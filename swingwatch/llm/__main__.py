"""CLI entry point for the corpus jobs: ``python -m swingwatch.llm JOB``."""

from swingwatch.catalog import collect_jobs
from swingwatch.cli import main
from swingwatch.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs(jobs))
