"""Models fitted on the sales fact.

Each prediction uses only the sales lines up to a cutoff date and is returned alongside the actual
outcome for backtesting. Use the as-of date as the cutoff to predict the future instead.
"""
