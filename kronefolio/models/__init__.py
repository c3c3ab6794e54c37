"""Portfolio models: NOK conversion, position netting, valuation and reporting."""
