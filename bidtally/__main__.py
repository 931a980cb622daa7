"""Entry point for ``python -m bidtally`` and ``spark-submit``."""

import sys

from bidtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
