"""Structured Streaming ingestion of rating deliveries."""
