"""Report the top products in each monthly spend spike."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bit_xor,
    col,
    count,
    desc,
    explode,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from billsentry.functions.columns import explode_variants
from billsentry.functions.money import sum_amounts
from billsentry.functions.periods import month_start
from billsentry.operators.skew import find_hot_keys, salted_join_summary, salted_join
from billsentry.operators.timeline import vendor_month_window, build_monthly_timeline
from billsentry.operators.vendor_rules import in_spike_month
from billsentry.settings import STANDARD_RULE_SETTINGS, RuleSettings
from billsentry.sources.schemas import VENDOR, VENDOR_MONTH_KEY
from billsentry.storage.scratch import materialize

PRODUCT = "canonical_line_item_id"

_AMOUNTS = ("item_amount", "previous_amount")

# An invoice id billed once is used by at most two spikes: its own month's and the next month's.
_USES_OF_AN_OWN_ID = 2


def get_top_spike_products(
    invoices: DataFrame,
    lines: DataFrame,
    top: int = 3,
    settings: RuleSettings = STANDARD_RULE_SETTINGS,
) -> DataFrame:
    """Return the ``top`` products by cost for each spike, with their prior-month cost.

    Lines are matched to months by invoice id. They are scanned once, and only those for spike
    months and their prior months are aggregated. Invoice ids shared by several vendor-months are
    handled separately to avoid a many-to-many join with their products; see ``_from_shared_ids``.
    """
    spike_ids = materialize(_get_spike_and_prior_month_ids(invoices, settings))
    id_counts = spike_ids.groupBy("invoice_id").agg(count("*").alias("row_count"))
    priced_lines = lines.filter(col("total_amount").isNotNull())
    # AQE handles skewed ids in this join, so no second scan is needed to sample for hot keys.
    costs = materialize(
        priced_lines.join(
            materialize(id_counts.select("invoice_id")), "invoice_id", "left_semi"
        )
        .groupBy("invoice_id", PRODUCT)
        .agg(F.sum("total_amount").alias("amount"))
    )
    shared_flags = id_counts.withColumn(
        "is_shared", col("row_count") > _USES_OF_AN_OWN_ID
    )
    flagged_ids = salted_join_summary(spike_ids, shared_flags, ["invoice_id"])
    sum_by_product = partial(
        _sum_product_amounts, costs, find_hot_keys(costs, ["invoice_id"])
    )
    unshared_totals = materialize(
        sum_by_product(flagged_ids.filter(~col("is_shared")), *VENDOR_MONTH_KEY)
    )
    product_totals = (
        unshared_totals.unionByName(
            _from_shared_ids(
                flagged_ids.filter("is_shared"), sum_by_product, unshared_totals, top
            )
        )
        .groupBy(*VENDOR_MONTH_KEY, PRODUCT)
        .agg(*(sum_amounts(name).alias(name) for name in _AMOUNTS))
    )
    return (
        product_totals.filter(col("item_amount").isNotNull())
        .withColumn("item_rank", _product_rank(*VENDOR_MONTH_KEY))
        .filter(col("item_rank") <= top)
        .select(*VENDOR_MONTH_KEY, "item_rank", PRODUCT, *_AMOUNTS)
    )


def _get_spike_and_prior_month_ids(
    invoices: DataFrame, settings: RuleSettings
) -> DataFrame:
    """Return the distinct invoice ids of each spike month (``in_spike``) and its prior month."""
    month = col("invoice_month")
    invoice_count = col("invoice_count")
    current_and_prior = explode_variants(
        {"in_spike": True, "billed_month": month, "row_count": invoice_count},
        {
            "in_spike": False,
            "billed_month": add_months(month, -1),
            "row_count": col("before"),
        },
    )
    compared_months = (
        build_monthly_timeline(invoices, settings)
        .withColumn("before", lag(invoice_count).over(vendor_month_window()))
        .filter(in_spike_month(settings))
        .select(*VENDOR_MONTH_KEY, current_and_prior)
    )
    invoice_months = invoices.select(
        "invoice_id", VENDOR, month_start("invoice_date").alias("billed_month")
    )
    matched_invoices = salted_join_summary(
        invoice_months, compared_months, [VENDOR, "billed_month"]
    )
    return matched_invoices.select(
        *VENDOR_MONTH_KEY, "invoice_id", "in_spike"
    ).distinct()


def _sum_product_amounts(
    costs: DataFrame, large_ids: DataFrame, ids: DataFrame, *keys: str
) -> DataFrame:
    """Sum both ``_AMOUNTS`` per key and product.

    ``item_amount`` is null if the product appears only in the prior month.
    """
    in_spike = col("in_spike")
    amount = col("amount")
    return (
        salted_join(costs, ids, ["invoice_id"], hot=large_ids)
        .groupBy(*keys, PRODUCT)
        .agg(
            sum_amounts(when(in_spike, amount)).alias("item_amount"),
            sum_amounts(when(in_spike, 0).otherwise(amount)).alias("previous_amount"),
        )
    )


def _from_shared_ids(
    shared: DataFrame, summed: Callable[..., DataFrame], own: DataFrame, top: int
) -> DataFrame:
    """Return the amounts from shared ids for products that could rank in a vendor-month's ``top``.

    A ``basket`` identifies a vendor-month's set of shared ids, and each distinct basket is
    aggregated once. ``own`` holds the totals from unshared ids. If it has k products for a month,
    only those can differ from their basket totals. The top products are therefore among those k
    and the basket's first k + ``top``, so the rest can be pruned without affecting the result.
    """
    shared = materialize(shared)
    hash_parts = (
        bit_xor(xxhash64(lit(seed), "invoice_id", "in_spike")) for seed in range(2)
    )
    baskets = materialize(
        shared.groupBy(*VENDOR_MONTH_KEY).agg(array(*hash_parts).alias("basket"))
    )
    representatives = baskets.groupBy("basket").agg(
        F.min(struct(*VENDOR_MONTH_KEY)).alias("holder")
    )
    basket_invoices = shared.join(
        materialize(representatives.select("basket", "holder.*")),
        list(VENDOR_MONTH_KEY),
    )
    ranked_products = materialize(
        summed(basket_invoices, "basket").withColumn("rank", _product_rank("basket"))
    )
    unshared_products = own.select(*VENDOR_MONTH_KEY, PRODUCT).join(
        baskets, list(VENDOR_MONTH_KEY)
    )
    max_rank = (zeroifnull("count") + top).cast("int")
    candidate_ranks = baskets.join(
        own.groupBy(*VENDOR_MONTH_KEY).count(), list(VENDOR_MONTH_KEY), "left"
    ).withColumn("rank", explode(sequence(lit(1), max_rank)))
    product_matches = salted_join(
        unshared_products, ranked_products, ["basket", PRODUCT]
    )
    rank_matches = salted_join(candidate_ranks, ranked_products, ["basket", "rank"])
    return (
        product_matches.select(own.columns)
        .union(rank_matches.select(own.columns))
        .distinct()
    )


def _product_rank(*keys: str) -> Column:
    return row_number().over(
        Window.partitionBy(*keys).orderBy(desc("item_amount"), PRODUCT)
    )
