"""DataFrame transformations that make up the record linkage pipeline."""
