"""Structured Streaming monitor: 15-minute buckets from both logs, stored and tested as they close."""
