"""Intermediate results of the two marts, for tracing a metric back to its source rows.

Each step reuses the marts' expressions and plans, so its output matches the data that the marts
are built from.
"""
