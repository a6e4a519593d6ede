"""Entry point for `python -m lendlens` and for spark-submit."""

import sys

from lendlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
