"""Entry point for ``python -m cratelake`` and for ``spark-submit``."""

import sys

from cratelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
