import sys

from airstate.llm.cli import main

sys.exit(main())
