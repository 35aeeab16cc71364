"""Feature engineering for the default model from raw transactions, loans and applications."""
