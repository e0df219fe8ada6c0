"""Data sources: tables, streams, recorded responses and the live platform."""
