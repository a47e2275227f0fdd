"""Entry point for ``python -m forgelens`` and for spark-submit."""

import sys

from forgelens.cli import main

sys.exit(main())
