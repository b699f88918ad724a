"""ticketscope: support-desk analytics on Spark.

Reads the desk's raw tables (tickets, agents, members, survey responses and the
ticket change feed), derives resolution time and the service-level flag, builds
one wide ticket table and computes the dashboard reports, data-quality checks,
change-feed merges, streaming aggregates and small models over it. Every step
is a DataFrame plan that Spark distributes; only a few scalars or short lists
(means of an iterative fit, days touched by a batch) reach the driver.
"""

__version__ = "0.1.0"
