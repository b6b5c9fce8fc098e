"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents (integer ``doc_id`` and ``text``) or of vectors (``vec_id``
and ``embedding``). Unless an operator documents otherwise:

- null text is treated as empty, and text of any length is processed in full;
- ids may be null or duplicated, and each input row produces one output row;
- empty input produces an empty result with the usual schema;
- extra columns never affect the result, and output columns replace input columns of the same name.

Intermediate results are materialized as Parquet tables under ``spark.checkpoint.dir``, so losing an
executor only reruns its active tasks. Nothing else in the library imports this package.
"""
