"""Jobs that update tables as batches arrive, with exactly-once semantics across restarts."""
