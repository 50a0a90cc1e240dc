"""Runnable jobs. Each takes paths and configuration, reads its inputs and writes its outputs."""
