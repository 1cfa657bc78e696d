"""Sources and sinks: files, stored tables, topics and databases."""
