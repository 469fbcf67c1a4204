"""Tables built from the operators: dimensions, facts and report tables."""
