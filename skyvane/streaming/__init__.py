"""Structured Streaming: the telemetry job, its presets, writers and restarts."""
