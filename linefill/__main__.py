"""Entry point for ``python -m linefill`` and ``spark-submit``."""

import sys

from linefill.cli import main

if __name__ == "__main__":
    sys.exit(main())
