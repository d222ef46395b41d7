"""Structured Streaming pipelines: feed to log, log to table, log audit, and
the stateful operators over the stream of trade writes."""
