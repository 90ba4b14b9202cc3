"""Ready-made jobs.  Each job function takes (spark, data_dir) and returns a DataFrame."""
