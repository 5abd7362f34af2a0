import sys

from basketeer.plans.cli import main

sys.exit(main())
