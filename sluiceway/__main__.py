"""Entry point for ``python -m sluiceway``. This file can also be passed to ``spark-submit``."""

import sys

from sluiceway.cli import main

if __name__ == "__main__":
    sys.exit(main())
