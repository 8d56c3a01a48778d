"""Model fitting and scoring on the encoded design matrix."""
