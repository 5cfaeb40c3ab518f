"""Ready-made jobs over an insurer's policy, person, site, claim and case note tables.

Each job takes a session and the folder that holds those tables as Parquet, and returns a DataFrame.
The folder is only read: a job that writes does so in a new ``Workspace``. The ``..._SQL`` constant
after a job states the same result in DuckDB's dialect, and the tests compare the two.
"""
