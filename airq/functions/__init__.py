"""Column expressions: exact fixed-point rounding, city parsing, severity tiers, text matching."""
