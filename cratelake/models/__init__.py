"""Models for missing-value imputation and risk scoring."""
