"""Table-level jobs: ingestion, interests, addresses, statements, deduplication, graph and quality."""
