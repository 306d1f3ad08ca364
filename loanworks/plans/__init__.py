"""Query plans over the loan tables: decisions, reports, what-ifs and incremental runs."""
