"""Entry point for ``python -m wardcast`` and ``spark-submit``."""

import sys

from wardcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
