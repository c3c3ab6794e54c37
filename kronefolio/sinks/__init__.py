"""Output sinks: stored tables, the catalog and the shared scratch directory."""
