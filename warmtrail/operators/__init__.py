"""DataFrame transformations that decode, validate, reshape and score browsing histories."""
