"""Named reports and batch jobs.

Each plan takes ``(spark, source)``, where ``source`` is the directory of ``<table>.parquet``
extracts. All other parameters are keyword arguments with defaults. Jobs that write tables accept a
``target`` directory and return the written data. If ``target`` is omitted, they do a trial run
that writes to a new subdirectory of the shared checkpoint directory.
"""
