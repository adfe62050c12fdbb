"""Job entry points. Each takes a SparkSession and a source, and returns a DataFrame.

A source is a directory of Parquet tables or an ``Inputs`` instance, which can read raw files instead
and can override the fleet's capacities, reserves and burn-rate window.

Jobs that write take an ``output_dir``. It defaults to a new directory under
``spark.checkpoint.dir``, which is useful for trial runs. Each module has a ``<module>_sql``
counterpart with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""

from datetime import datetime

# Jobs never read the system clock. Trial runs use this fixed time; scheduled runs pass their own.
DEFAULT_RUN_TIME = datetime(2022, 2, 7, 8, 0)
