"""Data sinks: tables with idempotent writes, keyed messages, HTTP endpoints and image stores."""
