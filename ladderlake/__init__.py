"""ladderlake: exchange market data on Spark.

Turns landed exchange messages into typed feed tables, keeps a level-2 order
book together with a validity-interval (type-2) history of every price level,
and audits both.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code serves batch jobs and Structured
Streaming micro-batches.

Packages:

* ``ladderlake.sources``   - declared-schema readers and writers.
* ``ladderlake.functions`` - column expressions (decimals, times, JSON fields).
* ``ladderlake.operators`` - the data work: feeds, updates, book, history, audits.
* ``ladderlake.plans``     - jobs of the form ``job(spark, root) -> DataFrame``
  that read the stored tables under ``root`` and run the operators.
* ``ladderlake.streaming`` - restartable streaming versions of the jobs.
"""

__version__ = "0.1.0"
