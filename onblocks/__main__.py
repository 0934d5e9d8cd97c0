"""CLI entry point. Run with `python -m onblocks`, or pass this file to spark-submit."""

import sys

from onblocks.cli import main

if __name__ == "__main__":
    sys.exit(main())
