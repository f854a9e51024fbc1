"""Entry point: run ``python -m airtally``, or pass this file to ``spark-submit``."""

import sys

from airtally.cli import main

sys.exit(main())
