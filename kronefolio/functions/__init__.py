"""Column expressions: text cleaning, currency conversion and portfolio measures."""
