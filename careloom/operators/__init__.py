"""DataFrame transformations, grouped by customer support domain."""
