"""Shared logical plans for order line filters, purchase days, master tables and coupon wallets."""
