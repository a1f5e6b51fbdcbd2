"""Analytics on the published fact tables.

Each window partition holds a single time series, so its size is bounded by the number of months reported rather than
by the size of a feed or basin.
"""
