"""Reading extracts and writing tables: specs, extract readers, CSV and JDBC sinks."""
