"""Data sources and sinks: input tables, the timing service, buckets and the lake."""
