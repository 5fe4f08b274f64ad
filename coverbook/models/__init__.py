"""Customer retention forecasts: lapse, churn, near-term payments and lifetime value."""
