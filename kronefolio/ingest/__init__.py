"""Jobs that load raw sheets, records and rate documents into the stored tables."""
