"""Entry point for `python -m ratemill` and for spark-submit."""

import sys

from ratemill.cli import main

sys.exit(main())
