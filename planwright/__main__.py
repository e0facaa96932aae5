"""Entry point for `python -m planwright` and `spark-submit planwright/__main__.py`."""

import sys

from planwright.cli import main

sys.exit(main())
