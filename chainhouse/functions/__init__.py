"""Column expressions for identifiers, wei amounts and local time."""
