"""Sources and sinks: change logs, bucketed tables, files and the catalog."""
