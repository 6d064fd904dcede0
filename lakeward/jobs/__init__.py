"""Jobs that modify the lake: ingestion, consolidation, loads and repairs."""
