"""Raw extracts (declared schemas), their cleaning into tables, and sinks."""
