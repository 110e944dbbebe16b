"""Column expressions: line pricing and promotion tiers, exact decimal rounding, calendar
attributes, and parsing of hand-typed text."""
