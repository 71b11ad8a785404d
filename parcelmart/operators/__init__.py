"""Model operators: staging projections, the star schema, marts, reports and checks."""
