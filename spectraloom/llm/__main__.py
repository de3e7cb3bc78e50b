"""Run a corpus job from the command line: ``python -m spectraloom.llm JOB DATA_DIR``."""

from spectraloom.cli import main
from spectraloom.llm import queries

if __name__ == "__main__":
    main(jobs={name: getattr(queries, name) for name in queries.__all__})
