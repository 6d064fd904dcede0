"""Read-only reports on the zones, the lake table and the run histories."""
