"""Sources and sinks: declared table schemas, delimited text, text files, JDBC and the catalog."""
