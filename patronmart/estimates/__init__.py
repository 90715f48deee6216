"""Estimates from sketches: bounded-size summaries that trade a small, known error for speed."""
