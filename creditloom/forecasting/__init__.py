"""Monthly cash-flow series, their seasonal forecasts, and reports on saved forecasts."""
