"""Jobs and queries: operators composed over a folder of source tables."""
