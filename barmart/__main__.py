"""CLI entry point for ``python -m barmart`` and ``spark-submit``."""

import sys

from barmart.cli import main

sys.exit(main())
