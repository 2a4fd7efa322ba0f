"""Continuous application of delta deliveries with Structured Streaming."""
