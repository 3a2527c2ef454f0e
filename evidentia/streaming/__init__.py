"""Structured Streaming jobs: reading ingestion, evidence monitors, live experiment readout."""
