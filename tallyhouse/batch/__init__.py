"""The daily batch job: all-or-nothing application of batch dates to a stored warehouse."""
