"""airq: air-quality analytics on Spark.

Turns landed monitoring-station catalogues and API responses into clean readings, loads them into
a star schema, screens out implausible values, and reports daily city averages, severity tiers,
safety-limit breaches, trends, rankings and data-quality findings, all as DataFrame plans.
"""

__all__ = ["config"]
