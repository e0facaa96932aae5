"""Business logic expressed as DataFrame transformations. Nothing in this package modifies a persisted table."""
