"""Table and stream readers with declared schemas, and sinks."""
