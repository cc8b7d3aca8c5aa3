import sys

from ledgerframe.cli import main

sys.exit(main())
