"""Entry point for ``python -m claimtide`` and ``spark-submit``."""

import sys

from claimtide.cli import main

sys.exit(main())
