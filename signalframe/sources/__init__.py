"""Readers and writers: raw deliveries, bar tables, caches and run summaries."""
