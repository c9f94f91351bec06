"""Small synthetic corpora for tests."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

# Extra input columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "doc",
        "row",
        "block",
        "queue",
        "host",
        "kept",
        "node",
        "ids",
        "spans",
        "findings",
        "weight",
    ),
    *(
        "id_rank",
        "text_key",
        "row_count",
        "dropped",
        "n_tokens",
        "held_out",
        "_salt",
        "odd.name",
    ),
)

_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
_SYLLABLES = "ka lo mi ne ru sa te vo zé ßa ño".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lowercase(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words, twelve per line."""
    rng = Random(str(seed))
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) for start in range(0, num_words, 12)
    )


def make_edge_case_rows(long_doc_words: int = 60_000) -> list[tuple]:
    """Return (ID, text, source) rows covering nulls, empty and long texts, ties, and duplicate rows and IDs."""
    return [
        (1, None, "a"),
        (2, "", "a"),
        (3, " \t\r\n\x0b\x0c", None),
        (4, generate_text("long", long_doc_words), "b"),
        (5, generate_text("twin", 120), "a"),
        (6, generate_text("twin", 120), "b"),
        (7, generate_text("repeated row", 90), "a"),
        (7, generate_text("repeated row", 90), "a"),
        (8, generate_text("one id", 70), None),
        (8, generate_text("two texts", 80), "b"),
        (None, generate_text("no id", 100), "a"),
        (None, None, None),
        (-(2**63), "One", "b"),
        (9, "ÉCOLE İstanbul ΟΔΟΣ é ́x no break  🙂 \x00 \x1c <|endoftext|>\r\n", "a"),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from (ID, text, optional source) rows, adding ``CONFLICTING_COLUMN_NAMES``."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    extra_columns = (lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return (
        spark.createDataFrame(table).repartition(partitions).select("*", *extra_columns)
    )


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def find_min_reachable_nodes(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node in ``edges`` to the smallest node in its connected component."""
    neighbours, min_reachable = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in min_reachable:
                min_reachable[node] = start
                stack.extend(neighbours[node])
    return min_reachable


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest ID in each row's connected component. Edges are pairs of row indices."""
    roots = find_min_reachable_nodes(edges)
    members = defaultdict(list)
    for index, row_id in enumerate(ids):
        members[roots.get(index, index)] += [] if row_id is None else [row_id]
    return [
        min(members[roots.get(index, index)], default=None) for index in range(len(ids))
    ]
