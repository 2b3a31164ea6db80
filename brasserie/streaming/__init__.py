"""Incremental maintenance: micro-batch folds into stored tables, streams and refresh runs."""
