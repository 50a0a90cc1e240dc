"""Stateful Structured Streaming operators and the runner that starts and supervises their queries."""
