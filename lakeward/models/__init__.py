"""Models built on the lake table after a load: views, data tests, history tables and aggregates."""
