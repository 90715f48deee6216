"""Schemas and readers for the shop's raw source tables."""
