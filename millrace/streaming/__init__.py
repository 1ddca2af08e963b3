"""Structured Streaming jobs that ingest new files from a directory and resume from a checkpoint."""
