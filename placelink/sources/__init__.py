"""Feed readers, and writers for intermediate, stored and published tables."""
