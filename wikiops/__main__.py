"""Entry point for ``python -m wikiops`` and for spark-submit."""

import sys

from wikiops.cli import main

if __name__ == "__main__":
    sys.exit(main())
