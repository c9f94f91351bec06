"""Document column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from billsentry.functions.columns import as_column, alias_columns

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Names of the columns returned by ``doc_key_columns``.
DOC_KEY_COLUMNS = ["id_rank", "text_key"]

_MAX_ID = (1 << 63) - 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return coalesce("text", lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary").alias("text")


def words(text: Column) -> Column:
    """Tokenize text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def doc_key_columns() -> list[Column]:
    """Return the two non-null key columns used to join results back to their documents.

    ``id_rank`` is the ID, with nulls sorted last. ``text_key`` distinguishes texts sharing an ID.
    """
    return alias_columns(
        id_rank=coalesce(col("doc_id").cast("long"), lit(_MAX_ID)),
        text_key=xxhash64("doc_id", text_or_empty()),
    )


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``doc`` struct to avoid name collisions with operator columns."""
    return struct(*map(as_column, docs.columns)).alias("doc")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element of an array function that uses it.
    """
    return transform(array(value), lambda bound: body(bound))[0]
