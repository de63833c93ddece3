"""Entry point for ``python -m newsloom`` and ``spark-submit``."""

import sys

from newsloom.cli import main

sys.exit(main())
