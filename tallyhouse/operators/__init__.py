"""DataFrame operators: numbering, lookups, merges, rules, calendar and checks."""
