import sys

from airstate.cli import main

sys.exit(main())
