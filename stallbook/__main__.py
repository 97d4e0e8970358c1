import sys

from stallbook.cli import main

sys.exit(main())
