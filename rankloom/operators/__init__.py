"""DataFrame transformations, all of which tolerate skewed keys."""
