"""Command-line entry point for the corpus jobs: ``python -m starspan.llm``."""

from starspan.cli import main
from starspan.jobs import get_module_jobs
from starspan.llm import jobs

if __name__ == "__main__":
    main(jobs=get_module_jobs(jobs))
