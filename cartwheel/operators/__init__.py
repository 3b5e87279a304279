"""DataFrame transformations: each takes and returns a DataFrame."""
