"""``python -m geotide``: see ``geotide.cli``."""

import sys

from geotide.cli import main

sys.exit(main())
