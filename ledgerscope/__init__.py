"""ledgerscope: corporate financial-statement analytics on Spark.

The library turns landed regulator API replies (company master, filing lists,
statement replies, document archives) into a clean statement ledger, maps
free-text account names to standard labels, builds yearly profitability,
growth and cash marts with industry-aware capital expenditure, flags unit
errors and one-off items, scores companies by year and over the long run, and
prepares report and document tables.

Every operator is a plain function from DataFrames to a DataFrame, so the
steps compose with ``DataFrame.transform`` and stay one lazy plan that
Catalyst optimises as a whole.
"""

__all__ = ["tables", "workspace"]
