"""cardwatch: card-transaction risk analytics on Spark.

The package is a set of DataFrame transformations shared by batch and
streaming jobs:

* ``sources``   -- reading stored tables and the raw transaction topic, and
                   the sinks the jobs write to;
* ``functions`` -- column expressions (UTC calendar fields, fraud rules,
                   labels, the split hash);
* ``operators`` -- DataFrame -> DataFrame building blocks (current history,
                   rolling features, enrichment, reports, reviews, profiles,
                   evaluation);
* ``model``     -- the random-forest fraud model: preparation, training,
                   evaluation, persistence and scoring;
* ``streaming`` -- Structured Streaming jobs with replay-safe sinks;
* ``plans``     -- runnable jobs that take a session and a folder of tables.
"""

__version__ = "0.1.0"
