"""lodestar: a star-schema warehouse library on Spark DataFrames.

It conforms raw extracts into typed operational tables, sets aside the rows
that break a rule, keeps insert-only dimensions with stable surrogate keys,
assembles the fact table and answers aggregate, trend and ranking reports.
The first application is a university enrolment-and-revenue model.
"""

__version__ = "0.1.0"
