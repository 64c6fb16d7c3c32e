"""CLI entry point for ``python -m riskweave`` and ``spark-submit``."""

import sys

from riskweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
