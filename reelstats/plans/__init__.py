"""Jobs and reports, organised into one package per domain.

Each package contains DataFrame transformation modules, a `queries` module that runs them on a
landing directory, and a `sql` module with equivalent DuckDB SQL that the tests use as a reference.
"""
