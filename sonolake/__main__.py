"""CLI entry point for ``python -m sonolake`` and ``spark-submit``."""

import sys

from sonolake.cli import main

if __name__ == "__main__":
    sys.exit(main())
