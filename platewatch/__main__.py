import sys

from platewatch.cli import main

sys.exit(main())
