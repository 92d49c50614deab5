"""Queries over the raw purchase log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.models import returning
from quarry.operators import purchases as ops
from quarry.operators.ingest import write_outcomes
from quarry.session import work_dir
from quarry.sources.tables import read_table


def _purchases(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "purchases")


def purchase_price_validate(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Parse prices; store valid rows with amounts and quarantine the rest; return all rows.

    Both tables are written in one pass, partitioned by ``valid``, and the
    returned rows are read back from them.
    """
    checked = ops.validate_prices(_purchases(spark, tables))
    root = output or work_dir(spark, "purchase-prices")
    return write_outcomes(checked.select("trans_id", "user_id", "product", "price", "amount", "valid"), F.col("valid"), root)


def product_price_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: transactions, total, average and exact median price."""
    return ops.product_price_stats(_purchases(spark, tables))


def product_price_median_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Per product: transactions and approximate median price."""
    return ops.product_price_median_approx(_purchases(spark, tables))


def user_distinct_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct transactions per buyer."""
    return ops.user_distinct_transactions(_purchases(spark, tables))


def user_last_purchase(spark: SparkSession, tables: str) -> DataFrame:
    """Each buyer's most recent transaction."""
    return ops.user_last_purchase(_purchases(spark, tables))


def buyer_retention_report(spark: SparkSession, tables: str) -> DataFrame:
    """How many buyers come back in each month after their first purchase, by month of first purchase."""
    return ops.buyer_retention(_purchases(spark, tables))


def buyer_return_forecast_job(spark: SparkSession, tables: str) -> DataFrame:
    """Each buyer's chance to buy again within 90 days of 2024, by a model of the buyers half a year before."""
    return returning.forecast(_purchases(spark, tables), datetime(2023, 7, 1), datetime(2024, 1, 1))


# Reference SQL (DuckDB dialect) stating what each query returns.

# Prices parsed by the price grammar.
PURCHASE_PRICE_VALIDATE_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(price, '^\s+|\s+$', '', 'g') AS p FROM purchases),
g AS (
  SELECT *, regexp_full_match(p, '(-?)(\$?)([0-9]+(\.[0-9]{1,2})?)( *\$)?')
            AND NOT (regexp_extract(p, '^(-?)(\$?)', 2) = '$' AND regexp_extract(p, '( *\$)$', 1) <> '') AS ok
  FROM t)
SELECT trans_id, user_id, product, price,
       CASE WHEN ok THEN CAST(regexp_extract(p, '^(-?)\$?([0-9.]+)', 1) || regexp_extract(p, '^(-?)\$?([0-9.]+)', 2)
                              AS DECIMAL(18,2)) END AS amount,
       coalesce(ok, false) AS valid
FROM g
"""

# Per product over valid, once-counted transactions.
PRODUCT_PRICE_STATS_SQL = r"""
WITH v AS (SELECT trans_id, product, amount FROM (""" + PURCHASE_PRICE_VALIDATE_SQL + r""") WHERE valid),
tx AS (SELECT trans_id, any_value(product) AS product, any_value(amount) AS amount FROM v GROUP BY trans_id)
SELECT product, count(*) AS n, CAST(sum(amount) AS DECIMAL(28,2)) AS total,
       CAST(sum(amount) AS DOUBLE) / count(*) AS avg_price,
       quantile_cont(CAST(amount AS DOUBLE), 0.5) AS median_price
FROM tx GROUP BY product
"""

# Distinct transactions per buyer.
USER_DISTINCT_TRANSACTIONS_SQL = """
SELECT user_id, count(DISTINCT trans_id) AS n_transactions FROM purchases GROUP BY user_id
"""

# Each buyer's latest transaction, ties to the greater id.
USER_LAST_PURCHASE_SQL = """
SELECT user_id, trans_id, product, price, paid_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY paid_at DESC, trans_id DESC) AS rn
  FROM purchases WHERE paid_at IS NOT NULL) WHERE rn = 1
"""

# Buyers active in each month, by the month of their first purchase.
BUYER_RETENTION_REPORT_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(date_trunc('month', paid_at) AS DATE) AS m FROM purchases WHERE paid_at IS NOT NULL),
c AS (SELECT *, min(m) OVER (PARTITION BY user_id) AS cohort FROM active),
n AS (SELECT cohort, CAST(date_diff('month', cohort, m) AS INTEGER) AS months_after, count(*) AS n_buyers FROM c GROUP BY ALL)
SELECT cohort, months_after, n_buyers, n_buyers / max(n_buyers) OVER (PARTITION BY cohort) AS share FROM n
"""

# Transactions and revenue per day, each transaction at its earliest row with a valid price.
DAILY_SALES_SQL = r"""
WITH prices AS (SELECT DISTINCT price, amount FROM (""" + PURCHASE_PRICE_VALIDATE_SQL + r""") WHERE valid),
t AS (SELECT trans_id, min(paid_at) AS paid_at, arg_min(amount, paid_at) AS amount
      FROM purchases JOIN prices USING (price) WHERE paid_at IS NOT NULL GROUP BY trans_id)
SELECT CAST(paid_at AS DATE) AS day, count(*) AS n_transactions, CAST(sum(amount) AS DECIMAL(28,2)) AS total
FROM t GROUP BY day
"""
