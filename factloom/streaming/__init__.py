"""Structured Streaming front ends of the loads."""
