"""DataFrame-to-DataFrame operators: deduplication, compositing, gridding, scoring and analytics."""
