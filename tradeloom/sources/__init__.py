"""Readers of the landed tables and the message log, and the pipelines' sinks."""
