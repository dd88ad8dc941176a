"""Sources and sinks: stored tables, live feed, archives, CSV, snapshots and writers."""
