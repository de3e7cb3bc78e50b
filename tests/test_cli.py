from pathlib import Path

import pytest

from spectraloom.cli import JOBS
from tests.checking import report, sql


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [job for job in JOBS if f"`{job}`" not in readme] == []
