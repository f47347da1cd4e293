"""Statistical methods implemented as DataFrame transformations."""
