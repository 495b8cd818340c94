"""Run a corpus job: ``python -m tabstat.llm JOB --input-dir TABLES --output-dir RESULTS``."""

from tabstat.cli import main

if __name__ == "__main__":
    main(modules=["tabstat.llm.jobs"])
