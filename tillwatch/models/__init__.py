"""Fitting, validating and tuning fraud classifiers with MLlib."""
