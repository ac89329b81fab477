"""DataFrame operators: placement, retry safety, key checks, log checks and profiles."""
