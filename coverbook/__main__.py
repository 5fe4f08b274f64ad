"""CLI entry point for ``python -m coverbook`` and ``spark-submit``."""

import sys

from coverbook.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
