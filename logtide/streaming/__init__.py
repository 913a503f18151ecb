"""Structured Streaming jobs: tailing log lines, ingest, windowed totals and micro-batch scoring."""
