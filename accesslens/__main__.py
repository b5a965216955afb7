import sys

from accesslens.cli import main

sys.exit(main())
