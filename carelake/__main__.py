"""Entry point for ``python -m carelake`` and ``spark-submit``."""

import sys

from carelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
