"""Analytics built on the models: holdings, tax lots, historical valuation, performance and risk."""
