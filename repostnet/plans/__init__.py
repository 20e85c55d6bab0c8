"""Batch jobs that connect sources, operators and sinks. Each job owns an output directory."""
