"""Jobs and reports that track changes across successive snapshots."""
