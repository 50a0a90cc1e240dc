"""Data sources and sinks: tables, message logs and streaming replays of stored data."""
