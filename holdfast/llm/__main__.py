"""CLI entry point for the corpus jobs: ``python -m holdfast.llm JOB --source FOLDER``."""

from holdfast.cli import main
from holdfast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
