"""Jobs and reports, composed from the operators and grouped by domain.

In each package, `queries` binds the jobs to the tables in a data directory. A `.sql` file with the
same name as a query provides its DuckDB reference implementation (see `kerbside.crosscheck`).
"""
