"""Online-shop metrics over the order-item explore, plus a few direct reports.

The explore joins order items to users, inventory items and products (and, for order-level
totals, the derived ``user_details`` table). Only the views a request touches are joined, and how is
left to the planner (broadcast when measured small, else sort-merge with skew splitting).

Money is ``decimal(18,2)`` in the tables and is summed as ``decimal(38,2)``.
Each job takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstone.functions.common import format_currency, safe_divide
from fieldstone.operators.aggregate_cache import refresh_aggregate
from fieldstone.operators.dedup import distinct_rows
from fieldstone.operators.explore import Condition, Dimension, Explore, Join, Measure, View, ref
from fieldstone.sources.store import version_path
from fieldstone.sources.tables import Tables

MONEY = "decimal(38,2)"
UTC = dt.timezone.utc


def _price() -> F.Column:
    return F.col(ref("order_items", "sale_price"))


def order_items_explore(t: Tables, user_details: DataFrame | None = None) -> Explore:
    """The order-item explore over the shop tables of ``t``."""
    views = {
        "order_items": View("order_items", t.order_items, ("id",)),
        "users": View("users", t.shop_users, ("id",)),
        "inventory_items": View("inventory_items", t.inventory_items, ("id",)),
        "products": View("products", t.products, ("id",)),
        "order_lines": View("order_lines", t.order_items, ("id",)),
    }
    joins = [
        Join("users", ref("order_items", "user_id"), "id"),
        Join("inventory_items", ref("order_items", "inventory_item_id"), "id"),
        Join("products", ref("inventory_items", "product_id"), "id"),
        # All items of the orders that an item belongs to.
        Join("order_lines", ref("order_items", "order_id"), "order_id", "one_to_many"),
    ]
    if user_details is not None:
        views["user_details"] = View("user_details", user_details, ("order_id", "user_id"))
        # Declared many-to-one, but a user has many orders: check_joins reports it.
        joins.append(Join("user_details", ref("order_items", "user_id"), "user_id"))
    column = lambda name, view, source: Dimension(name, F.col(ref(view, source)), (ref(view, source),))
    source = ref("users", "traffic_source")
    dims = {
        "category": column("category", "products", "category"),
        "department": column("department", "products", "department"),
        "distribution_center_id": column("distribution_center_id", "products", "distribution_center_id"),
        "state": column("state", "users", "state"),
        "status": column("status", "order_items", "status"),
        "is_search_user": Dimension("is_search_user", F.col(source) == "Search", (source,)),
    }
    cost = ref("inventory_items", "cost")
    margin = _price() - F.col(cost)
    complete_search = (F.col(ref("order_items", "status")) == "Complete") & (F.col(source) == "Search")
    measures = {
        "item_count": Measure("item_count", "count", "order_items", cast="bigint"),
        "total_sale_price": Measure("total_sale_price", "sum", "order_items", _price(), cast=MONEY),
        "total_gross_margin": Measure("total_gross_margin", "sum", "order_items", margin, columns=(cost,), cast=MONEY),
        "costed_items": Measure("costed_items", "count", "order_items", margin, columns=(cost,), cast="bigint"),
        "sales_from_complete_search_users": Measure("sales_from_complete_search_users", "sum", "order_items", _price(),
                                                    where=complete_search, columns=(source,), cast=MONEY),
        "average_sale_price": Measure("average_sale_price", "avg", "order_items", _price()),
        "user_count": Measure("user_count", "count", "users", cast="bigint"),
        "orders_placed": Measure("orders_placed", "count_distinct", "order_items", F.col(ref("order_items", "order_id"))),
        "order_line_count": Measure("order_line_count", "count", "order_lines", cast="bigint"),
        "order_line_sales": Measure("order_line_sales", "sum", "order_lines", F.col(ref("order_lines", "sale_price")), cast=MONEY),
    }
    if user_details is not None:
        measures["order_count"] = Measure("order_count", "count", "user_details", cast="bigint")
        measures["total_order_revenue"] = Measure("total_order_revenue", "sum", "user_details",
                                                  F.col(ref("user_details", "total_revenue")), cast=MONEY)
    return Explore(views["order_items"], views, joins, dims, measures)


# --------------------------------------------------------------------------------------------
# Explore queries

_SHOP_JOINS_SQL = """
FROM order_items oi
LEFT JOIN shop_users u ON oi.user_id = u.id
LEFT JOIN inventory_items ii ON oi.inventory_item_id = ii.id
LEFT JOIN products p ON ii.product_id = p.id"""


def sales_by_category_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item count, sales and gross margin per product category and customer state."""
    e = order_items_explore(Tables(spark, tables_dir))
    return e.query(["category", "state"], ["item_count", "total_sale_price", "total_gross_margin"])


SALES_BY_CATEGORY_STATE_SQL = """
SELECT p.category, u.state, count(*) AS item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price,
       CAST(sum(oi.sale_price - ii.cost) AS DECIMAL(38,2)) AS total_gross_margin""" + _SHOP_JOINS_SQL + """
GROUP BY 1, 2
"""


def gross_margin_by_dc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gross margin (sale price minus inventory cost) per distribution center."""
    e = order_items_explore(Tables(spark, tables_dir))
    return e.query(["distribution_center_id"], ["item_count", "costed_items", "total_sale_price", "total_gross_margin"])


GROSS_MARGIN_BY_DC_SQL = """
SELECT p.distribution_center_id, count(*) AS item_count, count(oi.sale_price - ii.cost) AS costed_items,
       CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price,
       CAST(sum(oi.sale_price - ii.cost) AS DECIMAL(38,2)) AS total_gross_margin""" + _SHOP_JOINS_SQL + """
GROUP BY 1
"""


def search_complete_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: all sales, and sales of Complete items from Search users (one filtered measure)."""
    e = order_items_explore(Tables(spark, tables_dir))
    return e.query(["state"], ["item_count", "total_sale_price", "sales_from_complete_search_users"])


SEARCH_COMPLETE_SALES_SQL = """
SELECT u.state, count(*) AS item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price,
       CAST(sum(oi.sale_price) FILTER (WHERE oi.status = 'Complete' AND u.traffic_source = 'Search')
            AS DECIMAL(38,2)) AS sales_from_complete_search_users
FROM order_items oi LEFT JOIN shop_users u ON oi.user_id = u.id
GROUP BY 1
"""


def user_details_of(order_items: DataFrame, shop_users: DataFrame) -> DataFrame:
    """Revenue per (order, user) with the user's age, city and state."""
    per_order = (order_items.groupBy("order_id", "user_id")
                 .agg(F.sum("sale_price").cast(MONEY).alias("total_revenue")))
    users = shop_users.select(F.col("id").alias("_uid"), "age", "city", "state")
    return (per_order.join(users, per_order["user_id"] == users["_uid"], "left")
            .select("order_id", "user_id", "total_revenue", "age", "city", "state"))


def user_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the ``user_details`` derived table; returns the stored rows."""
    t = Tables(spark, tables_dir)
    path = version_path(spark, "shop", "user_details")
    user_details_of(t.order_items, t.shop_users).write.parquet(path)
    return spark.read.parquet(path)


USER_DETAILS_SQL = """
SELECT oi.order_id, oi.user_id, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_revenue,
       any_value(u.age) AS age, any_value(u.city) AS city, any_value(u.state) AS state
FROM order_items oi LEFT JOIN shop_users u ON oi.user_id = u.id
GROUP BY 1, 2
"""


def fanout_safe_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per state: item, order and revenue totals that stay right across the user_details fan-out.

    The explore's join check runs first; joins it reports are logged and handled as fanning.
    """
    import logging
    e = order_items_explore(Tables(spark, tables_dir), user_details(spark, tables_dir))
    for name in e.mark_fanning(["users", "user_details"]):
        logging.getLogger(__name__).warning("join %s is declared many-to-one but repeats keys", name)
    return e.query(["state"], ["item_count", "total_sale_price", "order_count", "total_order_revenue"])


FANOUT_SAFE_TOTALS_SQL = """
WITH items AS (
  SELECT u.state, count(*) AS item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price
  FROM order_items oi LEFT JOIN shop_users u ON oi.user_id = u.id GROUP BY 1
), ud AS (
  SELECT oi.order_id, oi.user_id, sum(oi.sale_price) AS total_revenue
  FROM order_items oi GROUP BY 1, 2
), reached AS (
  SELECT DISTINCT u.state, oi.user_id FROM order_items oi LEFT JOIN shop_users u ON oi.user_id = u.id
), orders AS (
  SELECT r.state, count(*) AS order_count, CAST(sum(ud.total_revenue) AS DECIMAL(38,2)) AS total_order_revenue
  FROM reached r JOIN ud ON r.user_id = ud.user_id GROUP BY 1
)
SELECT i.state, i.item_count, i.total_sale_price, o.order_count, o.total_order_revenue
FROM items i FULL JOIN orders o ON i.state IS NOT DISTINCT FROM o.state
"""


def basket_sales_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: its own items and sales, beside those of all orders that hold such an item."""
    e = order_items_explore(Tables(spark, tables_dir))
    sales = e.query(["category"], ["item_count", "total_sale_price", "orders_placed", "order_line_count", "order_line_sales"])
    return sales.withColumnsRenamed({"total_sale_price": "item_sales", "orders_placed": "order_count",
                                     "order_line_count": "basket_item_count", "order_line_sales": "basket_sales"})


BASKET_SALES_BY_CATEGORY_SQL = """
WITH items AS (
  SELECT p.category, oi.order_id, oi.sale_price
  FROM order_items oi LEFT JOIN inventory_items ii ON oi.inventory_item_id = ii.id LEFT JOIN products p ON ii.product_id = p.id
), own AS (
  SELECT category, count(*) AS item_count, CAST(sum(sale_price) AS DECIMAL(38,2)) AS item_sales, count(DISTINCT order_id) AS order_count
  FROM items GROUP BY 1
), basket AS (
  SELECT c.category, count(*) AS basket_item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS basket_sales
  FROM (SELECT DISTINCT category, order_id FROM items) c JOIN order_items oi USING (order_id) GROUP BY 1
)
SELECT own.*, basket_item_count, basket_sales FROM own JOIN basket ON own.category IS NOT DISTINCT FROM basket.category
"""


def min_price_items(spark: SparkSession, tables_dir: str, min_sale_price: float = 200.00) -> DataFrame:
    """Explore with a row filter callers cannot remove: sale_price >= ``min_sale_price``."""
    e = order_items_explore(Tables(spark, tables_dir))
    e.always_where = Condition(_price() >= F.lit(min_sale_price).cast("decimal(18,2)"), (ref("order_items", "sale_price"),))
    return e.query(["status"], ["item_count", "total_sale_price"])


MIN_PRICE_ITEMS_SQL = """
SELECT status, count(*) AS item_count, CAST(sum(sale_price) AS DECIMAL(38,2)) AS total_sale_price
FROM order_items WHERE sale_price >= 200.00 GROUP BY 1
"""


def high_avg_price_states(spark: SparkSession, tables_dir: str, min_average_sale_price: float = 50.00) -> DataFrame:
    """Explore with a group filter callers cannot remove: mean sale price above the value."""
    e = order_items_explore(Tables(spark, tables_dir))
    e.always_having = Measure("_avg_sale_price", "avg", "order_items", _price())
    e.having_min = min_average_sale_price
    return e.query(["state"], ["item_count", "total_sale_price"])


HIGH_AVG_PRICE_STATES_SQL = """
SELECT u.state, count(*) AS item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price
FROM order_items oi LEFT JOIN shop_users u ON oi.user_id = u.id
GROUP BY 1 HAVING avg(oi.sale_price) > 50.00
"""


def default_filtered_sales(spark: SparkSession, tables_dir: str, status: str = "Shipped", state: str = "California",
                           traffic_source: str = "Search") -> DataFrame:
    """Explore with required filters whose values callers may change but not drop."""
    e = order_items_explore(Tables(spark, tables_dir))
    e.always_filter = {ref("order_items", "status"): "Shipped", ref("users", "state"): "California",
                       ref("users", "traffic_source"): "Search"}
    return e.query(["category"], ["item_count", "total_sale_price"],
                   {ref("order_items", "status"): status, ref("users", "state"): state,
                    ref("users", "traffic_source"): traffic_source})


DEFAULT_FILTERED_SALES_SQL = """
SELECT p.category, count(*) AS item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price
""" + _SHOP_JOINS_SQL + """
WHERE oi.status = 'Shipped' AND u.state = 'California' AND u.traffic_source = 'Search'
GROUP BY 1
"""


def shipped_2018_items(spark: SparkSession, tables_dir: str, status: str | None = None,
                       delivered_between: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Items per department; by default only items shipped in 2018 (UTC).

    Filtering on status or on a delivered range waives the year filter.
    """
    e = order_items_explore(Tables(spark, tables_dir))
    shipped = F.col(ref("order_items", "shipped_at"))
    year = (shipped >= F.lit(dt.datetime(2018, 1, 1, tzinfo=UTC))) & (shipped < F.lit(dt.datetime(2019, 1, 1, tzinfo=UTC)))
    e.default_filter = Condition(year, (ref("order_items", "shipped_at"),))
    e.default_filter_unless = (ref("order_items", "status"), ref("order_items", "delivered_at"))
    filters: dict[str, object] = {}
    if status is not None:
        filters[ref("order_items", "status")] = status
    if delivered_between is not None:
        d = F.col(ref("order_items", "delivered_at"))
        filters[ref("order_items", "delivered_at")] = (d >= F.lit(delivered_between[0])) & (d < F.lit(delivered_between[1]))
    return e.query(["department"], ["item_count", "total_sale_price"], filters)


SHIPPED_2018_ITEMS_SQL = """
SELECT p.department, count(*) AS item_count, CAST(sum(oi.sale_price) AS DECIMAL(38,2)) AS total_sale_price
""" + _SHOP_JOINS_SQL + """
WHERE oi.shipped_at >= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND oi.shipped_at < TIMESTAMPTZ '2019-01-01 00:00:00+00'
GROUP BY 1
"""


def drill_down_items(spark: SparkSession, tables_dir: str, category: str | None = "Jeans",
                     state: str | None = "California") -> DataFrame:
    """The order items behind one (category, state) cell; NULL selects the NULL group."""
    e = order_items_explore(Tables(spark, tables_dir))
    rows = e.rows(["category", "state"])
    cell = F.col("category").eqNullSafe(F.lit(category)) & F.col("state").eqNullSafe(F.lit(state))
    return rows.where(cell).select(F.col(ref("order_items", "id")).alias("id"),
                                   F.col(ref("order_items", "order_id")).alias("order_id"),
                                   F.col(ref("order_items", "status")).alias("status"),
                                   _price().alias("sale_price"))


DRILL_DOWN_ITEMS_SQL = """
SELECT oi.id, oi.order_id, oi.status, oi.sale_price
""" + _SHOP_JOINS_SQL + """
WHERE p.category IS NOT DISTINCT FROM 'Jeans' AND u.state IS NOT DISTINCT FROM 'California'
"""


def refresh_sales_aggregate(spark: SparkSession, tables_dir: str, now: dt.datetime | None = None,
                            max_age: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Serve the stored category-by-state aggregate, rebuilding it when stale.

    Stale means the largest order item id changed or the copy is ``max_age`` old or older.
    """
    t = Tables(spark, tables_dir)
    trigger = t.order_items.agg(F.max("id")).first()[0]
    return refresh_aggregate(spark, f"sales_by_category_state/{_slug(tables_dir)}",
                             lambda: sales_by_category_state(spark, tables_dir), trigger, max_age, now)


def _slug(path: str) -> str:
    import hashlib
    return hashlib.sha1(path.encode()).hexdigest()[:12]


REFRESH_SALES_AGGREGATE_SQL = SALES_BY_CATEGORY_STATE_SQL


# --------------------------------------------------------------------------------------------
# Direct reports

def return_days_of(order_items: DataFrame) -> DataFrame:
    """Delivered date minus returned date, in days, for items with both dates (UTC)."""
    items = order_items.where(F.col("delivered_at").isNotNull() & F.col("returned_at").isNotNull())
    return items.select("id", F.to_date("delivered_at").alias("delivered_date"),
                        F.to_date("returned_at").alias("returned_date"),
                        F.datediff(F.to_date("delivered_at"), F.to_date("returned_at")).cast("int").alias("return_days"))


def return_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_days_of(Tables(spark, tables_dir).order_items)


RETURN_DAYS_SQL = """
SELECT id, CAST(delivered_at AS DATE) AS delivered_date, CAST(returned_at AS DATE) AS returned_date,
       CAST(CAST(delivered_at AS DATE) - CAST(returned_at AS DATE) AS INTEGER) AS return_days
FROM order_items WHERE delivered_at IS NOT NULL AND returned_at IS NOT NULL
"""


def monthly_sales_report_of(order_items: DataFrame) -> DataFrame:
    """Item count and sales per UTC month of ``created_at``, with sales as a currency string."""
    return (order_items.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("item_count"), F.sum("sale_price").cast(MONEY).alias("total_sale_price"))
            .withColumn("total_sale_price_text", format_currency("total_sale_price")))


def monthly_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_sales_report_of(Tables(spark, tables_dir).order_items)


MONTHLY_SALES_REPORT_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS item_count,
       CAST(sum(sale_price) AS DECIMAL(38,2)) AS total_sale_price,
       CASE WHEN sum(sale_price) < 0 THEN '-$' ELSE '$' END || format('{:,.2f}', abs(sum(sale_price))::DOUBLE)
         AS total_sale_price_text
FROM order_items GROUP BY 1
"""


def buyer_cohorts_of(order_items: DataFrame) -> DataFrame:
    """How many buyers of each first-order month buy again in each later month, and for how much.

    Items are summed to one row per buyer and month first; a cohort's months without a buyer have a row too.
    """
    month = (F.year("created_at") * 12 + F.month("created_at") - 1).cast("bigint")
    latest = order_items.agg(F.max(month)).first()[0]
    monthly = order_items.groupBy("user_id", month.alias("month")).agg(F.sum("sale_price").alias("sales"))
    monthly = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("user_id")))
    bought = monthly.groupBy("cohort", "month").agg(F.count("*").alias("buyers"), F.sum("sales").cast(MONEY).alias("sales"))
    # From here on there is at most one row per pair of months.
    first = bought.where(F.col("cohort") == F.col("month")).select("cohort", F.col("buyers").alias("cohort_size"))
    grid = first.withColumn("month", F.explode(F.sequence("cohort", F.lit(latest).cast("bigint"))))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    buyers = F.coalesce("buyers", F.lit(0).cast("bigint"))
    return grid.join(bought, ["cohort", "month"], "left").select(
        name.alias("cohort_month"), (F.col("month") - F.col("cohort")).alias("months_since"), "cohort_size", buyers.alias("buyers"),
        (buyers / F.col("cohort_size")).alias("return_rate"), F.coalesce("sales", F.lit(0).cast(MONEY)).alias("sales"))


def buyer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buyer_cohorts_of(Tables(spark, tables_dir).order_items)


BUYER_COHORTS_SQL = """
WITH items AS (
  SELECT user_id, date_trunc('month', created_at) AS month, sale_price, min(date_trunc('month', created_at)) OVER (PARTITION BY user_id) AS cohort
  FROM order_items
), sizes AS (
  SELECT cohort, count(DISTINCT user_id) AS cohort_size FROM items GROUP BY 1
), grid AS (
  SELECT cohort, cohort_size, unnest(generate_series(cohort, (SELECT max(month) FROM items), INTERVAL 1 MONTH)) AS month FROM sizes
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, date_diff('month', g.cohort, g.month) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT user_id) AS buyers, count(DISTINCT user_id) / any_value(cohort_size) AS return_rate,
       CAST(coalesce(sum(sale_price), 0) AS DECIMAL(38,2)) AS sales
FROM grid g LEFT JOIN items i ON g.cohort = i.cohort AND g.month = i.month
GROUP BY g.cohort, g.month
"""


def return_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of Complete or Returned items that were returned, and mean days to return, per category."""
    e = order_items_explore(Tables(spark, tables_dir))
    status = F.col(ref("order_items", "status"))
    rows = e.rows(["category"]).where(status.isin("Complete", "Returned"))
    delivered, returned = F.col(ref("order_items", "delivered_at")), F.col(ref("order_items", "returned_at"))
    days = F.datediff(F.to_date(returned), F.to_date(delivered))
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("counted_items"),
                 F.count_if(status == "Returned").alias("returned_items"),
                 F.avg(F.when((status == "Returned") & delivered.isNotNull() & returned.isNotNull(),
                              days.cast("double"))).alias("avg_days_to_return"))
            .select("category", "counted_items", "returned_items",
                    safe_divide("returned_items", "counted_items").alias("return_rate"), "avg_days_to_return"))


RETURN_RATE_BY_CATEGORY_SQL = """
SELECT p.category, count(*) AS counted_items, count(*) FILTER (WHERE oi.status = 'Returned') AS returned_items,
       (count(*) FILTER (WHERE oi.status = 'Returned')) / count(*) AS return_rate,
       avg(CAST(oi.returned_at AS DATE) - CAST(oi.delivered_at AS DATE))
         FILTER (WHERE oi.status = 'Returned' AND oi.delivered_at IS NOT NULL AND oi.returned_at IS NOT NULL)
         AS avg_days_to_return
""" + _SHOP_JOINS_SQL + """
WHERE oi.status IN ('Complete', 'Returned')
GROUP BY 1
"""


def events_explore_of(events: DataFrame, customer: DataFrame) -> DataFrame:
    """Per session (one user's UTC day): event count, span, first view and first purchase, and segment."""
    rows = distinct_rows(events, ["user_id", "ts", "event_type"])
    sessions = (rows.groupBy("user_id", F.to_date("ts").alias("_day"))
                .agg(F.count(F.lit(1)).alias("event_count"), F.min("ts").alias("session_start"),
                     F.max("ts").alias("session_end"),
                     F.min(F.when(F.col("event_type") == "view", F.col("ts"))).alias("first_view_at"),
                     F.min(F.when(F.col("event_type") == "purchase", F.col("ts"))).alias("first_purchase_at")))
    seg = customer.select(F.col("c_custkey").alias("_ck"), F.col("c_mktsegment").alias("segment"))
    return (sessions.join(seg, sessions["user_id"] == seg["_ck"], "left")
            .select(F.concat(F.col("user_id").cast("string"), F.lit("-"),
                             F.date_format("_day", "yyyy-MM-dd")).alias("session_id"),
                    "user_id", "segment", "event_count", "session_start", "session_end",
                    "first_view_at", "first_purchase_at"))


def events_explore(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return events_explore_of(t.events, t.customer)


EVENTS_EXPLORE_SQL = """
WITH e AS (SELECT DISTINCT * FROM events)
SELECT CAST(e.user_id AS VARCHAR) || '-' || strftime(CAST(e.ts AS DATE), '%Y-%m-%d') AS session_id,
       e.user_id, any_value(c.c_mktsegment) AS segment, count(*) AS event_count,
       min(e.ts) AS session_start, max(e.ts) AS session_end,
       min(e.ts) FILTER (WHERE e.event_type = 'view') AS first_view_at,
       min(e.ts) FILTER (WHERE e.event_type = 'purchase') AS first_purchase_at
FROM e LEFT JOIN customer c ON e.user_id = c.c_custkey
GROUP BY e.user_id, CAST(e.ts AS DATE)
"""
