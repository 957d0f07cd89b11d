"""Entry point for ``python -m warmtrail`` and ``spark-submit``."""

import sys

from warmtrail.cli import main

sys.exit(main())
