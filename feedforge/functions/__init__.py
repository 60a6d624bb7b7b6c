"""Column functions: seeded draws, token rules and batch names."""
