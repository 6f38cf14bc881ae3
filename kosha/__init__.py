"""kosha: semantic search over bilingual dictionaries, written as Spark jobs.

The package cleans dictionary definitions into sense fragments, embeds them
with a pluggable model, finds exact or approximate nearest neighbours by
cosine similarity for whole tables (or streams) of queries, and joins the
matches back to ranked headwords.  Import, export and integrity maintenance
are ordinary DataFrame operators.

Layout:

* ``kosha.functions`` - ``Column -> Column`` building blocks (text cleaning,
  vector maths, display formatting, embedding models).
* ``kosha.operators`` - ``DataFrame -> DataFrame`` operators (cleaning,
  similarity search, ANN index, joins and ranking, lookups, integrity checks,
  metrics).
* ``kosha.sources`` - readers and writers (Parquet tables, JDBC snapshots,
  vector CSV dumps, nested source records).
* ``kosha.plans`` - end-to-end jobs taking ``(spark, base_dir)`` that read the
  dictionary tables and return a result DataFrame.
* ``kosha.streaming`` - Structured Streaming versions of the request jobs.
"""

__version__ = "0.1.0"
