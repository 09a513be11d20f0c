import sys

from quaymark.cli import main

sys.exit(main())
