"""DataFrame jobs: extraction, validation, rate history and snapshot sync."""
