"""The command line lists every job with its one-line description."""

from __future__ import annotations

from tripstar.__main__ import main
from tripstar.plans import jobs_by_name


def test_list_shows_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in out}
    assert names == set(jobs_by_name())
    assert all(len(line.split(maxsplit=1)) == 2 for line in out)
