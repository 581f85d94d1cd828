"""Command-line entry point: ``python -m matchmart --help``."""

import sys

from matchmart.cli import main

sys.exit(main())
