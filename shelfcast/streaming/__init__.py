"""Continuous and incremental ingestion of the sales feed and scoring requests."""
