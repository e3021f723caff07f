"""Structured Streaming jobs. Each returns a configured writer; the caller picks the trigger."""
