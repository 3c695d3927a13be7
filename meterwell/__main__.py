import sys

from meterwell.cli import main

sys.exit(main())
