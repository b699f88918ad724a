"""Reports and jobs: the dashboard reports over the wide table, ticket-level
reports, the refresh job, and one (spark, folder) entry point per job."""
