"""CLI entry point for the corpus jobs: ``python -m cratelake.llm run | jobs``."""

import sys

from cratelake import llm
from cratelake.cli import main

if __name__ == "__main__":
    sys.exit(main(package=llm))
