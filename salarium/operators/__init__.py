"""DataFrame operators: modelling, distribution and role analytics, data quality."""
