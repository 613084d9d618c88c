"""End-to-end jobs composed from the operators: ingest, process, answer."""
