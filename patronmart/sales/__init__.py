"""Finance and operations reports: monthly sales, tax, lost orders, backlog and subscriptions."""
