"""Sources and sinks: table readers, landed text files, text reports, tables and event-log files."""
