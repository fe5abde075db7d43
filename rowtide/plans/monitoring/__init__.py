"""Jobs that monitor feed volume, ordering, replication lag and schema drift."""
