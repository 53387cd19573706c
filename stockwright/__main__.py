import sys

from stockwright.cli import main

sys.exit(main())
