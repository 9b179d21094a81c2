"""DataFrame -> DataFrame transformations over messages, windows and lookups."""
