"""Data exploration: search, lookups, ad hoc SQL and field extraction from raw JSON items."""
