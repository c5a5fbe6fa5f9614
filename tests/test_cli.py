"""Test the command-line interface."""

import pytest

from stockloom.cli import main
from stockloom.jobs import discover_jobs
from tests.support import at, line


def run(*args):
    main([*map(str, args), "--log-level", "OFF"])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
