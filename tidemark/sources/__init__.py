"""Sources and sinks: payload parsing, history files, partitioned stores, pages."""
