"""Batch and streaming loan underwriting on Spark.

Reads application, income, bureau, asset and repayment tables, validates and
joins them, scores each application against a policy, decides and prices it,
and writes the approved loans, with reports over every stage.
"""

from loanworks.policy import DEFAULT_POLICY, Policy
from loanworks.sources.tables import LoanTables, load_tables

__all__ = ["DEFAULT_POLICY", "LoanTables", "Policy", "load_tables"]
