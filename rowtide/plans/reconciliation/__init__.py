"""Jobs that detect mismatches between a replica, its change feed and its source."""
