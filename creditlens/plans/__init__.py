"""Ready-to-run jobs over a folder of source tables, each taking (spark, folder)."""
