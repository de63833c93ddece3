"""Ready-to-run queries of the form ``query(spark, data_dir) -> DataFrame``.

Each query reads its inputs from the datasets in ``data_dir`` and runs one job or operator end to
end. Jobs that modify tables run against new tables in a scratch directory and return their final
contents. The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""
