"""Statistical models that build on the descriptive analysis.

Each model first aggregates the orders or cells into counts and sums. Training iterates over that
small table, and scoring is a plain SQL expression.
"""
