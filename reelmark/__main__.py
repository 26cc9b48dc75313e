"""Entry point for ``python -m reelmark`` and ``spark-submit``."""

import sys

from reelmark.cli import main

if __name__ == "__main__":
    sys.exit(main())
