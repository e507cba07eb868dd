"""Sources: the stored tables and the landed API responses."""
