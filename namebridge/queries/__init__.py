"""Prebuilt jobs that run on a directory of input tables, each a function of ``(spark, data_dir)``.

Jobs that persist output also take ``work_dir``, which defaults to the ``spark.namebridge.workDir`` setting. Reuse
the same directory to overwrite, update or resume an earlier run. If neither is set, each call gets a new directory
under the cluster's shared directory. The ``*_sql`` modules hold reference implementations in plain DuckDB SQL, which
the tests compare with the Spark results.
"""
