import pytest

from backhaul.__main__ import main
from backhaul.catalog import discover_jobs


def test_lists_all_jobs_with_descriptions(capsys):
    main([])
    job_descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(job_descriptions) == set(discover_jobs()) and all(
        job_descriptions.values()
    )
