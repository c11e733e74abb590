"""Live Structured Streaming jobs: summary, ingest, delta panes, summary upserts and delayed flushes."""
