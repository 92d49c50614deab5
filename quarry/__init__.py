"""quarry: batch, streaming and model jobs over ratings, passengers, purchases and text.

The library is a set of functions from DataFrames to DataFrames (or Columns).
Everything runs as Spark SQL plans; Python only assembles expressions.

Subpackages:

* ``functions`` - Column builders: combinators, tokenizers, price parsing.
* ``sources``   - table, text-folder and CSV readers and the text / CSV sinks.
* ``operators`` - DataFrame operators: ratings analytics, word counts, splits,
  cleaning, validation and upserts.
* ``models``    - the ALS recommender and the survival classifier.
* ``plans``     - named queries and end-to-end jobs built from the above.
* ``streaming`` - Structured Streaming versions of the running counts and upserts.
"""

__all__ = ["functions", "sources", "operators", "models", "plans", "streaming"]
