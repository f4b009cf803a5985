"""Restartable Structured Streaming versions of the event and telemetry jobs."""
