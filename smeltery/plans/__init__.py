"""Pipeline jobs, with one package per business domain.

Each package contains its transformations, the steps that write the results to tables, and a
``queries`` module that runs against a directory of Parquet datasets. Where the queries can be
expressed in SQL, a ``duckdb_sql`` module provides an independent reference implementation for
the tests.
"""
