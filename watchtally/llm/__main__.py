"""CLI entry point: ``python -m watchtally.llm list`` and ``python -m watchtally.llm JOB FOLDER``."""

from watchtally.cli import main
from watchtally.llm.jobs import CORPUS_JOBS

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in CORPUS_JOBS})
