"""Entry point for `python -m balcao` and `spark-submit`."""

import sys

from balcao.cli.commands import main

if __name__ == "__main__":
    sys.exit(main())
