"""Behavioural transaction features, the feature catalog and missing value imputation."""
