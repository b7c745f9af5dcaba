"""Structured Streaming jobs over landed Bronze folders."""
