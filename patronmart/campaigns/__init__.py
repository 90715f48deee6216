"""Coupon holdings, campaign performance and audience selection."""
