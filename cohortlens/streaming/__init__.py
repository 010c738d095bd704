"""Streaming jobs that incrementally update a stored result as files are added to the source tables.

Each job processes all available data in micro-batches of at most ``files_per_batch`` files and returns
the stored result. Rerunning it with the same ``out_dir`` and study options resumes from its checkpoint,
so it is meant to run on a schedule. Tables that a job does not stream are assumed to be static.
Records can arrive years late, so there are no watermarks and no late data is dropped.
Each batch writes its own version of each table and reads only earlier versions, which makes batch retries
idempotent; see :mod:`cohortlens.sources.versions`. Data derived from static tables is materialized on the
first run. That data and all history are sorted by person, so a small batch reads only the relevant Parquet pages.

``sql/`` contains reference SQL for the result of each job once all rows have been processed.
"""
