"""Jobs that write data: fetching pages, ingesting and repairing documents, and building tables."""
