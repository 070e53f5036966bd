import sys

from termstats.cli import main

sys.exit(main())
