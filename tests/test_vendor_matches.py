"""Vendor matching finds the correct match among ids that share a name. Uses synthetic vendors."""

from datetime import date, datetime
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from billsentry.models import vendor_matches
from billsentry.models.fitting import LogOddsModel
from billsentry.models.vendor_matches import suggest_matches
from billsentry.operators import skew
from billsentry.sources.schemas import VENDOR
from tests.made_up import (
    make_invoices_for_dates,
    create_raw_df,
    create_clean_invoices_df,
)
from tests.support import collect_sorted_rows

SAME_NAME_VENDOR_COUNT = 80


@pytest.fixture(scope="module")
def matches(spark):
    """Return suggested matches for vendors that each have an old and a new id.

    Vendors that share a name differ in category, and all old ids bill before any new id.
    """
    directory, invoices, merges = [], [], []

    def add_vendor(vendor, name, category, new_id_has_invoices=True):
        for suffix in ("old", "new"):
            directory.append(
                {
                    VENDOR: f"{vendor}-{suffix}",
                    "vendor_name": name,
                    "category": category,
                }
            )
        invoices.extend(
            make_invoices_for_dates(f"{vendor}-old", "2020-01-01 2020-06-01")
        )
        if new_id_has_invoices:
            invoices.extend(
                make_invoices_for_dates(f"{vendor}-new", "2021-01-01 2021-06-01")
            )

    for n in range(40):
        add_vendor(
            f"known{n}", f"Name{n // 2}", f"kind{n % 2}", new_id_has_invoices=n % 5 > 0
        )
        ids = {"old_vendor_id": f"known{n}-old", "new_vendor_id": f"known{n}-new"}
        merges.append({"merge_id": n, "merged_at": datetime(2022, 1, 1), **ids})
    for n in range(SAME_NAME_VENDOR_COUNT):
        add_vendor(f"billed{n}", "Acme", f"kind{n}")
        add_vendor(
            f"unbilled{n}",
            "Acme",
            f"kind{SAME_NAME_VENDOR_COUNT + n}",
            new_id_has_invoices=False,
        )
    matches_df = suggest_matches(
        create_raw_df(spark, "vendor_directory", directory),
        create_clean_invoices_df(spark, invoices),
        create_raw_df(spark, "vendor_merges", merges),
        date(2023, 1, 1),
    )
    return dict(collect_sorted_rows(matches_df, VENDOR, "match_vendor_id"))


@pytest.mark.parametrize("kind", ["billed", "unbilled"])
def test_finds_every_match_among_same_name_vendors(matches, kind):
    for n in range(SAME_NAME_VENDOR_COUNT):
        old_id = f"{kind}{n}-old"
        new_id = f"{kind}{n}-new"
        assert (matches[old_id], matches[new_id]) == (new_id, old_id)


def suggest_matches_with_merged_vendors(spark, directory, invoices, merged_vendors):
    """Return suggested matches after adding merged vendors whose two ids bill similarly."""
    directory = list(directory)
    invoices = list(invoices)
    merges = []
    for n in range(merged_vendors):
        ids = {"old_vendor_id": f"known{n}-old", "new_vendor_id": f"known{n}-new"}
        merges.append({"merge_id": n, "merged_at": datetime(2022, 1, 1), **ids})
        for year, vendor in enumerate(ids.values(), 2020):
            directory.append(
                make_directory_entry(vendor, f"Known{n} Inc", f"kind{n % 4}")
            )
            invoices += make_invoices_for_dates(vendor, f"{year}-01-{n % 28 + 1}")
    matches_df = suggest_matches(
        create_raw_df(spark, "vendor_directory", directory),
        create_clean_invoices_df(spark, invoices),
        create_raw_df(spark, "vendor_merges", merges),
        date(2023, 1, 1),
    )
    return dict(collect_sorted_rows(matches_df, VENDOR, "match_vendor_id"))


def make_directory_entry(vendor, name, category="kind0"):
    return {VENDOR: vendor, "vendor_name": name, "category": category}


def test_word_shared_by_all_names_does_not_cause_cartesian_product(spark, monkeypatch):
    pair_counts = []

    def pairs_within_spy(*args):
        pairs_df = skew.pairs_within(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(vendor_matches, "pairs_within", pairs_within_spy)
    directory = [make_directory_entry(str(n), f"Name{n // 2} Inc") for n in range(400)]
    invoices = [
        row
        for n in range(400)
        for row in make_invoices_for_dates(str(n), f"{2020 + n % 2}-01-05")
    ]
    actual = suggest_matches_with_merged_vendors(
        spark, directory, invoices, merged_vendors=300
    )
    assert 0 < sum(pair_counts) < 50_000
    assert actual == {str(n): str(n ^ 1) for n in range(400)}


def test_billing_pattern_distinguishes_vendors_with_same_name_and_category(spark):
    directory = [make_directory_entry(str(n), f"Name{n // 2} Inc") for n in range(200)]
    invoice_dates = [
        f"{2020 + n % 2}-01-{25 if n >= 20 and n % 2 else 5}" for n in range(200)
    ]
    invoices = [
        row
        for n, day in enumerate(invoice_dates)
        for row in make_invoices_for_dates(str(n), day)
    ]
    actual = suggest_matches_with_merged_vendors(
        spark, directory, invoices, merged_vendors=30
    )
    assert actual == {str(n): str(n ^ 1) if n < 20 else None for n in range(200)}


@pytest.mark.parametrize(
    "first, shared, pause", [(6, -1, 0), (2, 6, 0), (-1, 4, 0.4), (0, 0, 1)]
)
def test_candidates_include_every_pair_above_score_threshold(
    spark, first, shared, pause
):
    rng = Random(0)
    words = ["Inc"] * 9 + ["The"] * 5 + list("abcdefghijkl")
    names = [" ".join(rng.choices(words, k=rng.randint(1, 5))) for _ in range(150)]
    invoice_dates = {
        str(n): f"{rng.randint(2018, 2022)}-{rng.randint(1, 12)}-1" for n in range(120)
    }
    directory = [make_directory_entry(str(n), name) for n, name in enumerate(names)]
    profiles_df = vendor_matches._build_vendor_profiles(
        create_raw_df(spark, "vendor_directory", directory),
        create_clean_invoices_df(
            spark,
            [
                row
                for item in invoice_dates.items()
                for row in make_invoices_for_dates(*item)
            ],
        ),
        create_raw_df(spark, "vendor_merges", []),
    ).localCheckpoint()
    weights = {"same_first_word": first, "shared_words": shared, "pause": pause}
    model = LogOddsModel(-4.0, weights | {"size_difference": -1.0})
    all_pairs_df = vendor_matches._pair_by_key(
        vendor_matches._explode_name_words(profiles_df).withColumn("key", col("word"))
    )
    expected, actual = (
        set(
            map(
                frozenset,
                collect_sorted_rows(pairs_df.filter(model.of() > 0), "one", "other"),
            )
        )
        for pairs_df in (
            all_pairs_df,
            vendor_matches._find_candidate_pairs(profiles_df, model, 0.5),
        )
    )
    assert expected and actual == expected


def test_tiled_self_join_emits_each_pair_in_a_group_once(spark, as_on_a_cluster):
    groups = {"large": range(200), "small": range(200, 203), "single": [203]}
    rows = [(key, n) for key, members in groups.items() for n in members]
    pairs_df = skew.pairs_within(
        spark.createDataFrame(rows, "key string, n int"), "key", "n"
    )
    actual = sorted(
        tuple(sorted([left.n, right.n])) for left, right in pairs_df.collect()
    )
    assert actual == [
        pair for members in groups.values() for pair in combinations(members, 2)
    ]
