"""Entry point for ``python -m shelftally`` and ``spark-submit``."""

import sys

from shelftally.cli import main

if __name__ == "__main__":
    sys.exit(main())
