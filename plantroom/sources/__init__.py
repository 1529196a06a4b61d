"""Batch and streaming readers for stored tables and change logs."""
