"""CLI entry point: run ``python -m termweave``, or pass this file to ``spark-submit``."""

import sys

from termweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
