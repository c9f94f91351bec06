"""Cross-document line deduplication to remove menus, footers and other boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    collect_set,
    lit,
    percentile_approx,
    sequence,
    size,
    split,
    transform,
    when,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from billsentry.functions.columns import alias_columns
from billsentry.llm.corpus import (
    WHITESPACE,
    DOC_KEY_COLUMNS,
    doc_key_columns,
    let,
    text_or_empty,
    row_as_struct,
)
from billsentry.llm.line_runs import LineHashIndex
from billsentry.llm.workers import (
    Batches,
    Columns,
    columns_of,
    expand_counts,
    map_batches,
)
from billsentry.storage.scratch import materialize, create_temp_folder

MIN_KEY_LENGTH = 10


def dedup_lines(
    docs: DataFrame,
    runs: LineHashIndex | None = None,
    batches: int = 4,
    min_key_length: int = MIN_KEY_LENGTH,
) -> DataFrame:
    """Deduplicate lines, keeping each only in the lowest-ID document that contains it.

    A line's key is its text with surrounding whitespace trimmed and ASCII letters lowercased.
    Keys are compared by 128-bit hash. Lines with keys shorter than ``min_key_length`` characters
    are always kept, as are duplicates within the document that owns a line.

    Lines are added to the ``runs`` index in ascending ID order. ``batches`` sets the number of
    batches and does not affect the result. Reuse ``runs`` across incremental loads to also drop
    lines seen in earlier loads, regardless of ID order.

    Returns one row per input row: ``doc`` (the input columns with deduplicated ``text``),
    ``n_lines`` and ``n_dropped``. Null or empty text counts as one empty line and is left
    unchanged. Rows sharing an ID count as one document, and null IDs sort last. Empty input
    produces empty output.
    """
    spark = docs.sparkSession
    runs = runs or LineHashIndex(spark, create_temp_folder(spark))
    lines = materialize(
        map_batches(
            docs.select(*doc_key_columns(), text_or_empty().alias("text")),
            partial(_hash_lines, min_key_length),
            "id_rank long, text_key long, line_number int, line_hash binary",
        )
    )
    line_owners = reduce(
        DataFrame.union, map(runs.claim, _split_by_id_range(lines, batches))
    )
    # Including the document ID in the join key avoids skew from lines shared by many documents.
    dropped_lines = (
        lines.join(line_owners, ["line_hash", "id_rank"], "left_anti")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_set("line_number").alias("dropped"))
    )
    n_lines = size(split(text_or_empty(), "\n")).cast("long").alias("n_lines")
    deduped_text = when(col("dropped").isNull(), col("doc.text")).otherwise(
        let(split("doc.text", "\n"), _join_kept_lines)
    )
    return (
        docs.select(row_as_struct(docs), n_lines, *doc_key_columns())
        .join(materialize(dropped_lines), DOC_KEY_COLUMNS, "left")
        .select(
            *alias_columns(
                doc=col("doc").withField("text", deduped_text),
                n_lines=col("n_lines"),
                n_dropped=zeroifnull(array_size("dropped")).cast("long"),
            )
        )
    )


def _hash_lines(min_key_length: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        lines = pc.split_pattern(pc.ascii_lower(batch["text"]), "\n")
        doc_index, line_number = expand_counts(lines.value_lengths().to_numpy())
        keys = pc.ascii_trim(lines.flatten(), WHITESPACE)
        eligible_indices = np.flatnonzero(
            pc.utf8_length(keys).to_numpy() >= min_key_length
        )
        keys = keys.take(eligible_indices).cast("binary").to_pylist()
        yield columns_of(
            batch.select(DOC_KEY_COLUMNS).take(doc_index[eligible_indices])
        ) | {
            "line_number": line_number[eligible_indices],
            "line_hash": list(map(xxh3_128_digest, keys)),
        }


def _split_by_id_range(lines: DataFrame, batches: int) -> Iterator[DataFrame]:
    quantiles = [batch / batches for batch in range(1, batches + 1)]
    (upper_bounds,) = lines.agg(percentile_approx("id_rank", quantiles, 100)).first()
    for upper_bound in sorted(set(upper_bounds or []))[:-1]:
        yield lines.filter(col("id_rank") <= upper_bound)
        lines = lines.filter(col("id_rank") > upper_bound)
    yield lines


def _join_kept_lines(lines: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), "dropped")
    return array_join(transform(kept_indices, lambda i: lines[i]), "\n")
