"""Loan default models: training, storage, scoring and explanation."""
