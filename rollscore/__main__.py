"""CLI entry point for ``python -m rollscore`` and ``spark-submit``."""

import sys

from rollscore.cli import main

if __name__ == "__main__":
    sys.exit(main())
