"""Ready-made queries over a data folder.

Each takes a session and the folder that holds the input tables (see :mod:`quayside.queries.inputs`) and
returns a DataFrame with amounts as doubles. Those that store tables also take an ``output`` folder, and use
scratch space without one. Beside most queries stands the same result as plain DuckDB SQL, which the tests
compare them with.
"""
