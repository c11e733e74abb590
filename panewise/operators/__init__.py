"""DataFrame-to-DataFrame operators: ingest, windows and aggregates, replay, panes, lines, redrive, monitoring."""
