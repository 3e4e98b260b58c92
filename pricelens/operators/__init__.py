"""DataFrame operators: header mapping, observations, aggregation, views, analytics."""
