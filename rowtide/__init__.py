"""Change data capture on Spark: keep warehouse tables current from row-level change feeds."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
