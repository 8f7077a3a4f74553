"""DataFrame-in, DataFrame-out operators: profiles, insights, charts, PII, catalog, SQL."""
