"""CLI entry point for ``python -m instep`` and ``spark-submit instep/__main__.py``."""

import sys

from instep.cli import main

sys.exit(main())
