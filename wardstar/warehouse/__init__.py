"""Star schema storage and incremental loading of staged rows."""
