"""Entry point for ``python -m deckstrata`` and for ``spark-submit``."""

import sys

from deckstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
