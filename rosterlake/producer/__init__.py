"""Log producer: generate, validate and publish JSON-lines files."""
