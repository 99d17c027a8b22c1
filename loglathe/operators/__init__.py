"""DataFrame transformations that are not tied to one log family."""
