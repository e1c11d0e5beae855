"""DataFrame-to-DataFrame operators: staging, star schema, marts, quality, history."""
