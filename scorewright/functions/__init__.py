"""Column expressions: cleaning rules, features, scorecards and bands."""
