"""Sources and sinks: the message log, the client lake zones, the versioned snapshot, the sales tables."""
