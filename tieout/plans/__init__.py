"""Predefined pipelines for a folder of document-line tables, each taking ``(spark, folder)``.

A plan binds operators and jobs to the tables and columns described in :mod:`.dataset`. Plans that
write reports, state or models persist them in the ``keep`` directory for later runs to reuse.
If ``keep`` is omitted, they are written to scratch space. Each module has a companion ``*_sql``
module that defines the expected results in DuckDB SQL for the tests.
"""
