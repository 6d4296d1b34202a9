"""Column functions: parsing, formatting, calendar labels, segment and period predicates."""
