"""DataFrame operators: statistics, encoders, lookups, profiles, checks, row ids and models."""
