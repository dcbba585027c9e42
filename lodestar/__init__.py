"""lodestar: Spark-native inverted indexes, property-graph rounds and battle-log analytics.

The package is organised as

* ``sources``   - readers and writers: Parquet tables, raw JSON lines, text export,
                  versioned table publishing;
* ``functions`` - column expressions shared by the operators (seeded hashing,
                  name normalisation, distance bands);
* ``operators`` - DataFrame-to-DataFrame building blocks (postings, inverted index,
                  range lookup, arg-min, debits, gapless numbering, graph messages,
                  iterative vertex programs);
* ``plans``     - the jobs over the bestiary, feed, battle, combatant, engagement and
                  strike tables, each a function of ``(spark, tables_dir)``;
* ``streaming`` - Structured Streaming jobs that maintain tables while the feed and
                  the strike log arrive.
"""

__version__ = "0.1.0"
