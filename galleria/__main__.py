"""CLI entry point for ``python -m galleria`` and ``spark-submit galleria/__main__.py``."""

import sys

from galleria.cli import main

if __name__ == "__main__":
    sys.exit(main())
