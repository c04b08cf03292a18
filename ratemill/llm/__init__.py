"""Operators that turn a text corpus into training data: filter, deduplicate, pseudonymise, score, format and pack.

Nothing else in the library imports this package. Its operators share three conventions:

- A table of documents has a `text` column and, where rows are compared with each other, an integer `doc_id`.
- An operator that returns its input columns overwrites any that share a name with a result column, and
  passes all others through regardless of their names.
- Intermediate results are Parquet tables under `spark.checkpoint.dir`, so losing an executor only reruns its tasks.
"""
