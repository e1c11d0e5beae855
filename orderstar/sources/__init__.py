"""Table sources and sinks: raw tables, warehouse layers and published tables."""
