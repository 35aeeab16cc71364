import sys

from creditloom.cli import main

sys.exit(main())
