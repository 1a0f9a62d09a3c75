"""Structured Streaming forms of the jobs, for sightings that keep arriving."""
