"""Sources and sinks: table readers, export-file and response decoders, writers."""
