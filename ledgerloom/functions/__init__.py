"""Column-level helpers: text cleaning, parsing, units, periods, FX and rules."""
