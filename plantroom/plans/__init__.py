"""Multi-step jobs that read from a source and write data lake tables."""
