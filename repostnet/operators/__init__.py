"""DataFrame transformations for vertex and relation records."""
