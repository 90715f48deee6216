"""Customer lifecycle analytics: acquisition, retention, rank migration, churn and spend."""
