"""Column expressions: CSV field splitting, number grammars, scoring, exact weights."""
