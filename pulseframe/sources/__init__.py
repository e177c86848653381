"""I/O for tables with declared schemas, CSV text, request bodies, entry forms and small files."""
