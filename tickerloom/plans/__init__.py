"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries connect the input tables to operators, jobs and streams using the standard parameters. Those
that write output use a new scratch directory and return the data read back from it. The adjacent
``.sql`` files are reference implementations that the tests compare against.
"""
