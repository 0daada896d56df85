"""DataFrame operators: temporal, metrics, dimensions, facts, reports, history, checks."""
