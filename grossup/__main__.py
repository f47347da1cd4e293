"""CLI entry point for ``python -m grossup`` and ``spark-submit``."""

import sys

from grossup.cli import main

if __name__ == "__main__":
    sys.exit(main())
