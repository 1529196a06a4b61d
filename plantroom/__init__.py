"""Batch and streaming analytics for equipment telemetry from connected buildings."""
