"""DataFrame operators: unify, profile, impute, correlate, engineer, split, balance, evaluate."""
