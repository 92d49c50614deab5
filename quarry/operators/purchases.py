"""Retail purchase analytics over a raw payment log.

The log holds replays (the same row again) and retries (the same
``trans_id`` a little later), hand-typed prices and a few products that take
a large share of all rows.  Every transaction is counted once by first
reducing to one row per ``trans_id``: that shuffle is keyed on an id with no
skew.  Per-product statistics then aggregate partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.prices import price_amount


def validate_prices(purchases: DataFrame, price: str = "price") -> DataFrame:
    """Every row with ``amount`` (decimal(18,2), NULL when invalid) and ``valid``."""
    amount = price_amount(price)
    return purchases.select(
        "trans_id", "user_id", "product", price,
        amount.alias("amount"),
        amount.isNotNull().alias("valid"),
    )


def valid_transactions(purchases: DataFrame) -> DataFrame:
    """One row per transaction with a valid price: ``trans_id, product, amount``.

    A transaction's rows agree on product and price, so de-duplicating the
    three columns leaves one row per transaction.  This is a hash aggregate
    that already drops replays inside each task before the shuffle, instead
    of a sort-based ``first()`` over string columns.
    """
    return validate_prices(purchases).where("valid").select("trans_id", "product", "amount").distinct()


def product_price_stats(purchases: DataFrame) -> DataFrame:
    """Per product: ``n`` transactions, ``total``, ``avg_price`` and exact ``median_price``.

    Transactions are first reduced to one row per (product, amount) with a
    count, so the median aggregate holds one entry per distinct amount of a
    product rather than one per transaction.  The median is the middle amount,
    or the mean of the two middle amounts when ``n`` is even.
    """
    tx = valid_transactions(purchases)
    by_amount = tx.groupBy("product", "amount").agg(F.count(F.lit(1)).alias("k"))
    stats = by_amount.groupBy("product").agg(
        F.sum("k").alias("n"),
        F.sum(F.col("amount") * F.col("k")).cast("decimal(28,2)").alias("total"),
        F.percentile(F.col("amount").cast("double"), F.lit(0.5), F.col("k")).alias("median_price"),
    )
    return stats.select(
        "product", "n", "total", (F.col("total").cast("double") / F.col("n")).alias("avg_price"), "median_price"
    )


def product_price_median_approx(purchases: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per product: ``n`` and an approximate median from a bounded-size summary.

    The summary returns one of the amounts with rank error at most
    ``n / accuracy``; its size grows with ``accuracy``, not with ``n``.
    """
    tx = valid_transactions(purchases)
    return tx.groupBy("product").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("amount").cast("double"), 0.5, accuracy).alias("median_price"),
    )


def user_distinct_transactions(purchases: DataFrame) -> DataFrame:
    """``user_id, n_transactions``: distinct ``trans_id`` per buyer."""
    return purchases.groupBy("user_id").agg(F.count_distinct("trans_id").alias("n_transactions"))


def latest_purchase_struct() -> F.Column:
    """Ordering for "most recent": latest ``paid_at``, then greater ``trans_id``."""
    return F.max(F.struct("paid_at", "trans_id", "product", "price"))


def user_last_purchase(purchases: DataFrame) -> DataFrame:
    """Each buyer's most recent transaction (rows without ``paid_at`` ignored).

    ``max`` over a struct compares field by field, so this is a plain partial
    aggregate: no window, no sort of a heavy buyer's rows.
    """
    last = purchases.where(F.col("paid_at").isNotNull()).groupBy("user_id").agg(latest_purchase_struct().alias("m"))
    return last.select("user_id", "m.trans_id", "m.product", "m.price", "m.paid_at")


def month_number(day: F.Column) -> F.Column:
    """Calendar months since year 0, so that months can be subtracted."""
    return F.year(day) * 12 + F.month(day)


def buyer_retention(purchases: DataFrame) -> DataFrame:
    """Buyers who come back, by month of first purchase: ``cohort, months_after, n_buyers, share``.

    Any row with ``paid_at`` is a purchase.  Each task reduces a buyer's rows to the
    set of their months, which the calendar bounds, so one shuffle brings
    buyers together whatever the number of their purchases.
    """
    month = F.trunc(F.col("paid_at").cast("date"), "month")
    buyers = purchases.where(F.col("paid_at").isNotNull()).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = buyers.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    after = (month_number(F.col("month")) - month_number(F.col("cohort"))).cast("int")
    counts = active.groupBy("cohort", after.alias("months_after")).agg(F.count(F.lit(1)).alias("n_buyers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("n_buyers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("n_buyers") / size)


def sale_rows(purchases: DataFrame) -> DataFrame:
    """Rows that may count as a sale: ``trans_id, paid_at, amount``, those without a valid price or a time left out."""
    rows = purchases.select("trans_id", "paid_at", price_amount("price").alias("amount"))
    return rows.where(F.col("paid_at").isNotNull() & F.col("amount").isNotNull())


def daily_sales(purchases: DataFrame) -> DataFrame:
    """``day, n_transactions, total``: each transaction counts once, on the day of its earliest valid row."""
    first = sale_rows(purchases).groupBy("trans_id").agg(F.min(F.struct("paid_at", "amount")).alias("first"))
    return first.groupBy(F.col("first.paid_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("first.amount").cast("decimal(28,2)").alias("total")
    )
