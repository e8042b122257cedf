"""Column expressions: cleaning, keyed randomness and closed-form statistics."""
