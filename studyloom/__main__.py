"""Entry point for `python -m studyloom` and for `spark-submit`."""

import sys

from studyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
