"""Ways in and out: stored tables, stage and legacy CSV folders, the collection run, feature-file writes."""
