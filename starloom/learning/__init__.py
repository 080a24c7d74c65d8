"""Machine learning models for imputation and prediction on the source data."""
