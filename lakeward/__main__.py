import sys

from lakeward.cli import main

sys.exit(main())
