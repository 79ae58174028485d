"""Jobs: one function per query, each taking (spark, data_dir) and returning its table."""
