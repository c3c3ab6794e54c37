"""Market data: daily closes, returns, volatility, correlations and the full set of euro exchange rates."""
