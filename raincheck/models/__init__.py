"""Models for regression, forecasting, imputation, clustering and classification."""
