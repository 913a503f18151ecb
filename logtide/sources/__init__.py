"""Readers and writers: input tables, the raw and enriched event tables, and data-set file listings."""
