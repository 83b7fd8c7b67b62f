"""Structured Streaming jobs over the order event stream and the clickstream."""
