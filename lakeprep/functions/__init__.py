"""Column expressions: strict JSON access, key patterns, dates and schema lookups."""
