"""Structured Streaming jobs over incoming crawl files and the at-least-once feeds."""
