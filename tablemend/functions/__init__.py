"""Column functions: JSON encoding and checks, strict lookups, XML checks."""
