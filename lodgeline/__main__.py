"""CLI entry point for `python -m lodgeline` and `spark-submit`."""

import sys

from lodgeline.cli import main

sys.exit(main())
