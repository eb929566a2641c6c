"""Operators that prepare a text corpus for training a language model.

Nothing else in the library depends on this package. `queries` applies each operator to a directory
of Parquet tables.

Per-document operators are column functions, so they require no shuffle and leave other columns
unchanged. Cross-document operators take the names of an id column and a text column, work on copies
of those two, and write intermediate tables to the cluster's shared directory.
"""
