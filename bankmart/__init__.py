"""bankmart: retail-banking star schema and KPI reporting on Apache Spark.

The library turns four raw delivery tables (customers, accounts,
bank_transactions, branch_targets) into a star schema and reports on it.
Every builder is a function from DataFrames to a lazy DataFrame, so Catalyst
plans the whole query; only sinks and the refresh jobs run actions.
"""

__version__ = "0.1.0"
