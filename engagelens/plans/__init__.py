"""The data work: staging, intermediate and mart models, reports,
quality suites, analytics, refresh and incremental jobs."""
