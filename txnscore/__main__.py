"""CLI entry point for ``python -m txnscore`` and ``spark-submit``."""

import sys

from txnscore.cli import main

sys.exit(main())
