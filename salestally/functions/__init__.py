"""Column expressions: business rules, exact arithmetic, dates and text."""
