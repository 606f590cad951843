"""DataFrame operators: rules, updates, formulas, alignment, reconciliation, profiles."""
