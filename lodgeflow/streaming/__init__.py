"""Structured Streaming drivers for incremental, restartable loads."""
