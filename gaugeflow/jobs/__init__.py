"""Jobs that write: the table store, per-load ingest, metric folds and maintenance."""
