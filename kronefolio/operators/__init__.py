"""Domain-agnostic DataFrame operators for joins, merges, time series and graphs."""
