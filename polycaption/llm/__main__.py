"""Entry point for ``python -m polycaption.llm`` and for ``spark-submit``."""

from collections.abc import Sequence

from polycaption.cli import build_parser, run_job
from polycaption.llm import commands


def main(argv: Sequence[str] | None = None) -> None:
    """Run the text processing job specified by the command-line arguments."""
    run_job(build_parser("polycaption.llm", commands.__doc__, [commands]), argv)


if __name__ == "__main__":
    main()
