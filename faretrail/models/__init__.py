"""Models fitted to the fare history: trends, forecasts, curve shapes, tariff changes and search rates."""
