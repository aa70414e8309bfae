"""Structured Streaming jobs that tolerate restarts, replays and redeliveries."""
