"""Helpers for running vectorized code on Arrow batches and joining annotations to documents."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.runtime import materialize_as_table

Columns = Mapping[str, pa.Array | np.ndarray | list]
BatchFunction = Callable[[pa.RecordBatch], Columns]

BATCH_BYTES = 1 << 20
KEY_COLUMNS = ("doc", "variant")
KEY_SCHEMA = "doc long, variant long"
SPANS_TYPE = "array<struct<start: long, end: long>>"

_MAX_DOC_ID = 2**63 - 1


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, with null treated as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def get_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``text`` with a key that distinguishes documents even if ids are null or duplicated.

    ``doc`` is the id, with null mapped to the largest long, and ``variant`` is a hash of the text.
    """
    return docs.select(*_key(), text_bytes().alias("text"), *extra_cols)


def take_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in KEY_COLUMNS}


def _key() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return [doc_id.alias("doc"), F.xxhash64(text_bytes()).alias("variant")]


def get_annotated_texts(docs: DataFrame, annotations: DataFrame, how: str) -> DataFrame:
    """Join ``get_keyed_texts`` to each key's sorted, distinct annotations, as column ``notes``."""
    return get_keyed_texts(docs).join(
        _group_annotations_by_doc(annotations), list(KEY_COLUMNS), how
    )


def apply_annotations(
    docs: DataFrame, annotations: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Add the struct fields that ``build_fields`` computes from each document's annotation array.

    The array is null for a document without annotations.
    """
    key_col = unused_column_name(docs)
    docs = docs.withColumn(key_col, F.struct(*_key()))
    annotations_col = unused_column_name(docs)
    grouped = _group_annotations_by_doc(annotations).select(
        F.struct(*KEY_COLUMNS).alias(key_col), F.col("notes").alias(annotations_col)
    )
    return with_struct_fields(
        docs.join(grouped, key_col, "left"), build_fields(F.col(annotations_col))
    ).drop(key_col, annotations_col)


def select_unique_docs_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in ``keys``, deduplicated by key."""
    key_col = unused_column_name(docs)
    join_keys = keys.select(F.struct(*KEY_COLUMNS).alias(key_col))
    matched_docs = docs.withColumn(key_col, F.struct(*_key())).join(
        join_keys, key_col, "left_semi"
    )
    return matched_docs.dropDuplicates([key_col]).drop(key_col)


def _group_annotations_by_doc(annotations: DataFrame) -> DataFrame:
    """Collect each document's distinct annotations into a sorted ``notes`` array.

    The result is materialized so that adaptive execution can split the downstream join if a
    heavily repeated row skews it.
    """
    annotation = F.struct(
        *(name for name in annotations.columns if name not in KEY_COLUMNS)
    )
    grouped = annotations.groupBy(*KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(annotation)).alias("notes")
    )
    return materialize_as_table(grouped)


def unused_column_name(df: DataFrame) -> str:
    """Return a name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing any columns with the same names."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def compute_struct_column(
    batch_fn: BatchFunction,
    schema: str,
    batch_bytes: int = BATCH_BYTES,
    **inputs: Column
) -> Column:
    """Compute a struct of ``schema`` per row from batches of ``inputs``, which include ``text``."""
    process_batches = _make_batched_function(batch_fn, schema, batch_bytes)

    def compute_structs(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in process_batches(map(pa.RecordBatch.from_struct_array, structs)):
            yield batch.to_struct_array()

    # Marked nondeterministic so the optimizer does not re-evaluate it for a filter on one field.
    struct_udf = F.arrow_udf(compute_structs, schema).asNondeterministic()
    return struct_udf(
        F.struct(*(column.alias(name) for name, column in inputs.items()))
    )


def map_batches(
    df: DataFrame, batch_fn: BatchFunction, schema: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Map each batch of ``df`` to any number of rows of ``schema``.

    A batch holds about ``batch_bytes``, measured by the ``bytes`` column if there is one and by
    the length of ``text`` otherwise.
    """
    return df.mapInArrow(_make_batched_function(batch_fn, schema, batch_bytes), schema)


def _make_batched_function(batch_fn: BatchFunction, schema: str, batch_bytes: int):
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            has_bytes_column = "bytes" in batch.schema.names
            sizes = (
                batch["bytes"] if has_bytes_column else pc.binary_length(batch["text"])
            )
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy()) // batch_bytes)) + 1
            )
            for start, end in pairwise([0, *split_points.tolist(), len(batch)]):
                yield to_record_batch(batch_fn(batch[start:end]), arrow_schema)

    return process_batches


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_typed_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema], schema
    )


def broadcast_with_worker_cache(
    spark: SparkSession, value: object, build: Callable
) -> Callable:
    """Broadcast a fixed-size model and return a getter that caches ``build(value)`` per worker."""
    broadcast = spark.sparkContext.broadcast({"value": value})

    def get_or_build():
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["value"])
        return broadcast.value["built"]

    return get_or_build
