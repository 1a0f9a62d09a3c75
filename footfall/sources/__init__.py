"""Readers for the festival tables and raw text files, and output sinks."""
