"""Jobs: analyses bound to a table location, and report scripts that write result tables."""
