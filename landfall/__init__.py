"""landfall: land Avro message streams into analytic tables with Spark.

Functions take and return DataFrames, so the same transforms serve batch
reads of a topic dump and Structured Streaming queries.  Subpackages:

* ``sources``   - topics (Kafka or Parquet message directories) and landed tables
* ``functions`` - column functions: Avro decode/encode, text parsing, seeded draws
* ``operators`` - DataFrame operators: records, instructions, messages, accounts,
                  ledger entries, person records
* ``streaming`` - landing jobs and streaming aggregations with checkpoints
* ``plans``     - end-to-end jobs over a folder of tables, one per report
"""

import sys

from pyspark import cloudpickle

# Python workers receive this package's functions by value, so executors do
# not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
