"""CLI entry point for `python -m chainhouse` and spark-submit."""

import sys

from chainhouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
