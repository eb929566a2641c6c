"""Built-in queries, each a function of `(spark, tables)` that returns a DataFrame.

`tables` is the path to a directory of Parquet tables, or a deployment's `DeployedTables`. Keyword
parameters become CLI options, and docstrings become the help text. Queries never modify their
input: those that run a job write to a new directory in shared scratch storage and return the output
stored there.

If a query takes a `topic` or `measurement` and none is given, it defaults to that of its tables.

The query descriptions use these terms:

- A *timed* quote has a non-empty symbol and a valid timestamp. Symbols are matched exactly.
- A *priced* quote is a timed quote with a finite, positive price. An asset's *prices* are
  deduplicated by timestamp, keeping the highest price.
- An hour's *close* is its last price. Its *return* is the log return from the previous hour's
  close, clipped to [-0.1, 0.1]; the first hour after a gap has no return.
- Messages *arrive* in order of `logged_at`, `partition_no` and `offset_no`.

Each module has a companion `<module>_sql` with equivalent queries in plain DuckDB SQL, which serve
as documentation and as a reference for the tests.
"""
