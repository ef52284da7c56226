"""CLI entry point for corpus reports: ``python -m starloom.llm REPORT INPUT_DIR [options]``."""

from __future__ import annotations

from collections.abc import Sequence

from starloom import cli
from starloom.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected report."""
    cli.main(argv, cli.collect_jobs([queries]))


if __name__ == "__main__":
    main()
