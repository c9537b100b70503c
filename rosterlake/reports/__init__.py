"""Read-only reports on the message log, incoming records and stored versions."""
