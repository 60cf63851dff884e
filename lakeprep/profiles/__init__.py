"""Jobs that process delivered user profiles and their typed archive."""
