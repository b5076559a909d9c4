"""DataFrame operators: cleaning, keys, dimensions, facts, checks, profiles, reports."""
