"""DataFrame -> DataFrame operators of the wait-time reports; none of them collects data."""
