"""Analytics implemented as storage-independent DataFrame transformations.

Arguments that take daily gold rows, such as ``daily_df``, accept the gold table, a subset of it, or any
DataFrame with one row per (date, region, product) and the gold columns that the function uses.
"""
