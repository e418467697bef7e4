"""DataFrame operators: vintage resolution, subscriptions, reports, audits and statistics."""
