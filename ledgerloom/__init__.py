"""ledgerloom: multi-company ERP analytics as composable Spark DataFrame jobs.

Raw ERP and consolidation-cube extracts go in; typed staging tables, sales,
finance, stock and production facts, dimensions and subtotalled report
tables come out.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own expressions, so Catalyst plans the whole
chain; business rules, rates and the reporting date are arguments.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
