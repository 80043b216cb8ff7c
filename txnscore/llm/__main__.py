"""Runs a corpus query via ``python -m txnscore.llm`` or ``spark-submit``."""

import sys

from txnscore.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
