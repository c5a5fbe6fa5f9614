"""``python -m stockloom.llm``: one subcommand per corpus query."""

from collections.abc import Sequence

from stockloom.cli import build_parser, run_cli
from stockloom.jobs import get_module_jobs
from stockloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, then save its result or show the first rows."""
    run_cli(
        build_parser("stockloom.llm", queries.__doc__, get_module_jobs(queries)), argv
    )


if __name__ == "__main__":
    main()
