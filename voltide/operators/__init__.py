"""DataFrame-to-DataFrame transformations: chain clean-up, factors, sessions, feature layout, analytics."""
