"""Entry point for ``python -m fleetmetrics`` and ``spark-submit``."""

import sys

from fleetmetrics.cli import main

if __name__ == "__main__":
    sys.exit(main())
