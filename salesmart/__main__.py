"""CLI entry point for ``python -m salesmart`` and ``spark-submit salesmart/__main__.py``."""

import sys

from salesmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
