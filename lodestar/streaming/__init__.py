"""Structured Streaming jobs that keep tables current while the feed and the strike
log arrive. Each sink table is published in numbered versions keyed by the batch id,
so a batch replayed after a restart finds its version already written and changes
nothing; streaming state (deduplication) lives in the query's checkpoint."""
