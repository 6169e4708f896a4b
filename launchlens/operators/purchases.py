"""Aggregate transactions into spend per buyer and sale, using a sale calendar that also drives partition pruning."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    datediff,
    element_at,
    lit,
    ltrim,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    substring,
    to_json,
    trim,
    unix_date,
    when,
    zeroifnull,
)

from launchlens.config import BOX, MARKET_USER_KEY, PRODUCT_KEY, SALE_KEY, SPIN
from launchlens.operators.scaling import (
    broadcast_if_small,
    salt_hot_keys,
    with_position,
)
from launchlens.sources.schemas import DEBIT, conform_to_schema
from launchlens.sources.workspace import checkpoint

ANCHOR_COLUMNS = ("launch", "anchor_3m", "anchor_1m")
# Identifies a user within a sale. Includes the sale's market and launch because the buyer's tiers depend on them.
BUYER_KEY = [*MARKET_USER_KEY, "sale_id", "launch"]
# Above this many contiguous date ranges, filter with a byte mask instead of range predicates.
_MAX_DATE_RANGES = 8


def build_date_filter(date_col: Column, dates: Collection[date]) -> Column:
    """Build a predicate for ``date_col`` being in ``dates``, using literals to enable partition pruning."""
    ranges: list[tuple[date, date]] = []
    for day in sorted(dates):
        is_contiguous = ranges and (day - ranges[-1][1]).days <= 1
        ranges.append((ranges.pop()[0] if is_contiguous else day, day))
    if len(ranges) <= _MAX_DATE_RANGES:
        return reduce(
            operator.or_, (date_col.between(*bounds) for bounds in ranges), lit(False)
        )
    # Encode one byte per day in a single literal, because hundreds of date literals slow down query planning.
    start = ranges[0][0]
    end = ranges[-1][1]
    date_set = set(dates)
    mask = bytes(
        start + timedelta(days=offset) in date_set
        for offset in range((end - start).days + 1)
    )
    return date_col.between(start, end) & (
        substring(lit(mask), datediff(date_col, lit(start)) + 1, 1) == b"\x01"
    )


class SaleCalendar:
    """Checkpointed sale windows with a size estimate and a surrogate key, ``sale_id``, valid for this run only.

    User-level rows are shuffled with this key instead of a product name, which can be hundreds of characters long.

    Attributes:
        market: The market of the sales, or None for all markets.
        rows: The sale windows with their ids.
        lookup: ``rows`` for use in joins, with a broadcast hint if the calendar ``is_small``.
        names: The family and product of each ``sale_id``, selected from ``lookup``.
    """

    def __init__(
        self, windows: DataFrame, market: str | None, in_launch_order: bool = False
    ):
        """Build the calendar. ``in_launch_order`` assigns sequential ids from 0 by launch date, which costs a sort."""
        if in_launch_order:
            ordered = with_position(
                checkpoint(windows),
                [],
                block=zeroifnull(unix_date("launch")),
                order=SALE_KEY,
            )
            self.rows = checkpoint(
                ordered.select(*windows.columns, (col("position") - 1).alias("sale_id"))
            )
        else:
            self.rows = checkpoint(
                windows.withColumn("sale_id", monotonically_increasing_id())
            )
        # Safe to collect: at most one row per family and calendar day, regardless of the number of products.
        self._launch_days = (
            self.rows.groupBy("family", *ANCHOR_COLUMNS)
            .agg(
                F.max("eff_end").alias("eff_end"),
                F.sum(octet_length(to_json(struct("*")))).alias("bytes"),
            )
            .collect()
        )
        self.market = market
        self.lookup = broadcast_if_small(
            self.rows, sum(row.bytes for row in self._launch_days)
        )
        self.is_small = self.lookup is not self.rows
        self.names = self.lookup.select("sale_id", *PRODUCT_KEY)

    def _launches(self, family: str | None) -> list[Row]:
        return [
            row
            for row in self._launch_days
            if row.launch and family in (None, row.family)
        ]

    def selling_days(self, family: str) -> set[date]:
        """Return the dates on which any product in the family is on sale. No other dates need to be scanned."""
        ordinals: set[int] = set()
        for row in self._launches(family):
            ordinals.update(range(row.launch.toordinal(), row.eff_end.toordinal() + 1))
        return set(map(date.fromordinal, ordinals))

    def anchor_days(
        self, family: str | None = None, anchors: Sequence[str] = ANCHOR_COLUMNS
    ) -> set[date]:
        """Return the snapshot dates that determine buyer tiers, for one family or for all."""
        return {row[anchor] for row in self._launches(family) for anchor in anchors}

    def attach(
        self,
        transactions: DataFrame,
        join_keys: Sequence[str],
        how: str = "inner",
        sales: Column | None = None,
        family: str | None = None,
    ) -> DataFrame:
        """Inner or left join raw transactions to the sale windows, optionally filtered by the ``sales`` predicate.

        If ``family`` is given, only its windows are joined and counted against the broadcast limit. If the windows
        are too large to broadcast, hot keys (best sellers and rows without a product) are salted. Streaming input is
        not salted, because its micro-batches are bounded.
        """
        sales_df = (
            self.rows if family is None else self.rows.filter(col("family") == family)
        )
        lookup = broadcast_if_small(
            sales_df,
            sum(row.bytes for row in self._launch_days if family in (None, row.family)),
        )
        windows = lookup if sales is None else lookup.filter(sales)
        if lookup is not sales_df or transactions.isStreaming:
            return transactions.join(windows, list(join_keys), how)
        transactions, windows = salt_hot_keys(transactions, windows, join_keys)
        return transactions.join(windows, [*join_keys, "salt"], how).drop("salt")


def normalize_reason_id(reason: Column) -> Column:
    """Normalize a ledger reason to the spin id format by stripping surrounding spaces and leading zeros.

    Comparing ids as strings avoids a regex and a cast on the largest table, and a non-numeric
    reason simply matches no id. Signed numbers are reason codes, never spin ids.
    """
    trimmed = trim(reason)
    unpadded = ltrim(trimmed, lit("0"))
    return (
        when(reason >= "1", trimmed)
        .when(unpadded >= "1", unpadded)
        .when((unpadded == "") & (trimmed != ""), "0")
    )


def get_ledger_debits(ledger: DataFrame) -> DataFrame:
    """Return all debits with a non-null user id. ``product_id`` is the reason normalized to the spin id format.

    Debits are logged with either sign, so spend is the absolute value. Fractional amounts are preserved.
    """
    debits = conform_to_schema(ledger, "spin_ledger").filter(
        (col("direction") == DEBIT) & col("user_id").isNotNull()
    )
    return debits.select(
        "reason_id",
        normalize_reason_id(col("reason_id")).alias("product_id"),
        "user_id",
        "dt",
        F.abs(zeroifnull("delta")).alias("spend"),
        "loaded_at",
    )


def get_market_usage(usage: DataFrame, market: str | None) -> DataFrame:
    """Return usage rows with a non-null user id for one market or all markets, including non-box spend.

    Refunds remain negative, and amounts are truncated to integers per row.
    """
    in_market = (
        col("country").isNotNull() if market is None else col("country") == market
    )
    spend = zeroifnull(col("amount").cast("long")).cast("double")
    return (
        conform_to_schema(usage, "box_usage")
        .filter(in_market & col("user_id").isNotNull())
        .select(
            "product_id", "country", "user_id", "dt", spend.alias("spend"), "loaded_at"
        )
    )


def find_purchases(
    calendar: SaleCalendar,
    ledger: DataFrame | None = None,
    usage: DataFrame | None = None,
) -> DataFrame:
    """Return the transactions from the ledger, the usage table or both that fall within their product's sale window.

    The ledger has no market column, so spins are joined on product id only.
    """
    sources = []
    if ledger is not None:
        sources.append((SPIN, get_ledger_debits(ledger), ["product_id"]))
    if usage is not None:
        sources.append(
            (BOX, get_market_usage(usage, calendar.market), ["product_id", "country"])
        )

    family_dfs = []
    for family, transactions, join_keys in sources:
        transactions = transactions.filter(
            build_date_filter(col("dt"), calendar.selling_days(family))
        )
        matched = calendar.attach(transactions, join_keys, family=family)
        on_sale = matched.filter(col("dt").between(col("launch"), col("eff_end")))
        family_dfs.append(
            on_sale.select(*BUYER_KEY, "product_id", "dt", "spend", "loaded_at")
        )
    return reduce(DataFrame.unionByName, family_dfs)


def buyer_days(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases to one row per buyer and day, which bounds each user's rows by the number of sale days."""
    return (
        purchases.groupBy(*BUYER_KEY, "dt")
        .agg(count("*").alias("purchases"), F.sum("spend").alias("spend"))
        .withColumn("day_n", datediff("dt", "launch"))
    )


def aggregate_buyer_totals(purchases: DataFrame) -> DataFrame:
    """Return one row per buyer with their first purchase date and ``total`` spend over the whole sale."""
    return (
        purchases.groupBy(*BUYER_KEY)
        .agg(F.min("dt").alias("first_dt"), F.sum("spend").alias("total"))
        .withColumn("first_day", datediff("first_dt", "launch"))
    )


def is_first_purchase_day() -> Column:
    """Check whether a buyer-day row is the buyer's first in the sale."""
    return (
        row_number().over(
            Window.partitionBy(*MARKET_USER_KEY, "sale_id").orderBy("day_n")
        )
        == 1
    )


def build_spend_vectors(buyer_days: DataFrame, horizon: int) -> DataFrame:
    """Return one row per buyer with ``cum_spend``, an array of cumulative spend from day 0 through the horizon."""

    def add_daily_spend(acc: Column, day: Column) -> Column:
        running_total = element_at(acc, -1) + day["spend"]
        return concat(
            F.slice(acc, 1, day["day_n"]),
            array_repeat(running_total, horizon + 1 - day["day_n"]),
        )

    daily_spend = sort_array(
        collect_list(when(col("day_n") <= horizon, struct("day_n", "spend")))
    )
    return buyer_days.groupBy(*BUYER_KEY).agg(
        F.min("day_n").alias("first_day"),
        aggregate(
            daily_spend, array_repeat(lit(0.0), horizon + 1), add_daily_spend
        ).alias("cum_spend"),
        F.sum("spend").alias("total"),
    )
