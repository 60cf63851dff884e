"""Per-decade reports on the movie table."""
