"""Time intelligence, job monitoring and schema analysis for a database estate, on PySpark.

Each layer depends only on those listed before it:

* ``functions``: column expressions for dates, clock times, packed values, money and names.
* ``sources``: declared schemas, readers and idempotent writers.
* ``operators``: DataFrame-to-DataFrame transformations that implement the analytical logic.
* ``streaming``: jobs that incrementally update stored tables as files arrive.
* ``plans``: the named reports and batch jobs, each a function of ``(spark, source)``.
"""

__version__ = "0.1.0"
