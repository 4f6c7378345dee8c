"""Test that the jobs guide stays in sync with the code."""

import re
from pathlib import Path

from tripmill.cli import JOBS, STREAMS
from tripmill.queries import get_query_catalogue


def test_all_jobs_streams_and_queries_are_documented():
    guide = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text(
        encoding="utf-8"
    )
    documented_names = {*re.findall(r"`([\w-]+)", guide), "query", "list-queries"}
    assert {*JOBS, *STREAMS, *get_query_catalogue()} - documented_names == set()
