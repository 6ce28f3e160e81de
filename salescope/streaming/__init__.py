"""Structured Streaming jobs over the invoice delivery feed."""
