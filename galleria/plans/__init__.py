"""The jobs. Each takes a session and a source, and returns its result as a DataFrame.

Jobs that write take a ``target`` folder too, and publish their outputs there as a snapshot.
Each package's ``sql`` module states its results once more in DuckDB SQL, for the tests.
"""
