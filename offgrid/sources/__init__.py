"""Table scans with explicit schemas, page parsers for landed poll responses, and feed sinks."""
