"""Test resolution of vendor merge chains and cycles against an iterative Python reference."""

from datetime import datetime
from random import Random

from billsentry.operators import vendor_merges
from billsentry.operators.vendor_merges import get_latest_merges, resolve_surviving_ids
from billsentry.storage.scratch import materialize
from tests.made_up import create_raw_df
from tests.support import collect_sorted_rows


def create_merges_df(spark, merges):
    """Create a vendor merges DataFrame from (old id, new id, day of month) tuples."""
    rows = [
        {
            "merge_id": merge_id,
            "old_vendor_id": old_id,
            "new_vendor_id": new_id,
            "merged_at": datetime(2020, 1, day),
        }
        for merge_id, (old_id, new_id, day) in enumerate(merges)
    ]
    return create_raw_df(spark, "vendor_merges", rows)


def resolve_merge_chain(successors, vendor):
    path = [vendor]
    while path[-1] in successors:
        successor = successors[path[-1]]
        if successor in path:
            return vendor, min(path[path.index(successor) :]), None
        path.append(successor)
    return vendor, path[-1], len(path) - 1


def test_keeps_latest_valid_merge_per_vendor_id(spark):
    merges = [
        ("a", "b", 2),
        ("a", "c", 2),
        ("a", "d", 1),
        ("a", "a", 3),
        ("a", None, 3),
    ]
    merges_df = create_merges_df(spark, [*merges, ("a", "", 3), ("", "a", 3)])
    assert collect_sorted_rows(get_latest_merges(merges_df)) == [("a", "c")]


def test_resolves_chains_and_cycles_in_few_iterations(spark, monkeypatch):
    rng, successors = Random(0), {}
    unused_ids = iter(f"v{number}" for number in rng.sample(range(10_000), 10_000))
    for tail_len in (0, 1, 2, 3, 7, 8, 9, 100):
        for cycle_len in (0, 2, 3, 4, 5, 16, 17, 60):
            path = [next(unused_ids) for _ in range(tail_len + max(cycle_len, 1))]
            successors |= zip(
                path, path[1:] + (path[tail_len : tail_len + 1] if cycle_len else [])
            )
    successors |= {next(unused_ids): rng.choice(list(successors)) for _ in range(500)}

    materialize_calls = []
    monkeypatch.setattr(
        vendor_merges,
        "materialize",
        lambda df: materialize_calls.append(df) or materialize(df),
    )
    resolved_df = resolve_surviving_ids(
        create_merges_df(
            spark, [(old_id, new_id, 1) for old_id, new_id in successors.items()]
        )
    )
    all_vendor_ids = {*successors, *successors.values()}
    assert collect_sorted_rows(resolved_df) == [
        resolve_merge_chain(successors, vendor) for vendor in sorted(all_vendor_ids)
    ]
    assert len(materialize_calls) <= 9
