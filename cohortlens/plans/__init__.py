"""Batch jobs. Each reads a source, composes operators and models, writes any outputs and returns a DataFrame.

Every job is called as ``job(spark, source, **options)``. ``source`` is a folder of Parquet tables or
a :class:`cohortlens.Source`, which can also set the cohort table's name and location and the
source name. Jobs that write output take ``out_dir`` and overwrite their own previous output
there; if it is omitted, they write to a new folder under ``spark.checkpoint.dir``.

``sql/`` contains a reference query for each job whose result can be expressed in plain SQL.
"""
