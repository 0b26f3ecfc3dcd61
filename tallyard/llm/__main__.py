"""CLI entry point for the corpus jobs: ``python -m tallyard.llm <job> <data_dir>``."""

import sys

from tallyard.cli import main
from tallyard.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
