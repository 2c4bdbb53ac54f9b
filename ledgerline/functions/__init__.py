"""Column expressions: parsing, normalisation, comparison rules and tax formulas."""
