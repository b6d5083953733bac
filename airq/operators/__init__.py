"""DataFrame-to-DataFrame transformations: capping, daily averages, reports and quality checks."""
