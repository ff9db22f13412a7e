"""Runnable jobs: each loads its input tables, chains operators, writes its outputs and returns a DataFrame.

Every job takes ``(spark, data_dir)`` as its first arguments. Jobs that write output take ``out_dir`` next;
if it is omitted, they write to a new directory under the session's shared checkpoint directory.

The ``*_sql`` modules provide reference implementations in DuckDB SQL, and the tests compare the two.
"""
