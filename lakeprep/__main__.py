"""Entry point for ``python -m lakeprep`` and spark-submit."""

import sys

from lakeprep.cli import main

if __name__ == "__main__":
    sys.exit(main())
