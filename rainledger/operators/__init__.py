"""DataFrame-to-DataFrame transformations for the warehouse."""
