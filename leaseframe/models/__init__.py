"""Models trained on portfolio history to predict renewals, market rents and tenant sales."""
