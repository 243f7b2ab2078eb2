"""Column expressions for parsing and formatting paths, text, tags and metrics. No UDFs."""
