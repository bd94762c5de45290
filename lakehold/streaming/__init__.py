"""Structured Streaming plumbing: run-once triggers, checkpoints and idempotent batch sinks."""
