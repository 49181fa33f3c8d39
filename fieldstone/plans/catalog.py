"""Typed relational tables: creation with declared types, validated inserts and imports, column
additions, and snapshots with checked restores.

Ids that the setup jobs assign are 1-based ranks of names in code-point order, computed with a
window over the distinct names (a few hundred rows at most, since names repeat heavily).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldstone.operators import snapshots
from fieldstone.operators.backups import Backups
from fieldstone.operators.constraints import (ColumnSpec, TableSpec, add_column, check_columns, conform,
                                              create_table, import_rows, insert)
from fieldstone.sources.loaders import CORRUPT, read_csv
from fieldstone.sources.store import quote, version_path
from fieldstone.sources.tables import Tables

import pyspark.sql.types as T


def portfolio_spec() -> TableSpec:
    return TableSpec("Portfolio", [ColumnSpec("PortfolioId", "bigint", False), ColumnSpec("Name", "string"),
                                   ColumnSpec("ShortName", "string"), ColumnSpec("PortfolioInfo", "string")],
                     ("PortfolioId",), "catalog")


def category_spec() -> TableSpec:
    return TableSpec("Category", [ColumnSpec("CategoryId", "bigint", False), ColumnSpec("PortfolioId", "bigint", False),
                                  ColumnSpec("CategoryName", "string"), ColumnSpec("PortfolioInfo", "string")],
                     ("CategoryId",), "catalog")


def product_spec(full: bool = True) -> TableSpec:
    cols = [ColumnSpec("ProductId", "bigint", False)]
    if full:
        cols += [ColumnSpec("CategoryId", "bigint", False), ColumnSpec("PortfolioId", "bigint", False)]
    cols += [ColumnSpec("ProductName", "string"), ColumnSpec("ProductAssetCode", "varchar(25)"),
             ColumnSpec("ProductClass", "varchar(25)")]
    return TableSpec("Product", cols, ("ProductId",), "catalog")


def customer_spec() -> TableSpec:
    return TableSpec("Customer", [ColumnSpec("CustomerId", "varchar(36)", False), ColumnSpec("Name", "string", False),
                                  ColumnSpec("Location", "string", False)], ("CustomerId",), "catalog")


def hr_specs() -> list[TableSpec]:
    return [
        TableSpec("regions", [ColumnSpec("region_id", "bigint", False), ColumnSpec("region_name", "varchar(25)")],
                  ("region_id",), "hr"),
        TableSpec("countries", [ColumnSpec("country_id", "char(2)", False), ColumnSpec("country_name", "varchar(40)"),
                                ColumnSpec("region_id", "bigint")], ("country_id",), "hr"),
        TableSpec("departments", [ColumnSpec("department_id", "smallint", False),
                                  ColumnSpec("department_name", "varchar(30)"), ColumnSpec("manager_id", "int"),
                                  ColumnSpec("location_id", "smallint")], ("department_id",), "hr"),
    ]


def ranked_names(df: DataFrame, column: str, id_name: str, name_name: str) -> DataFrame:
    """One row per distinct non-NULL ``column`` value with its 1-based rank in code-point order."""
    names = df.select(F.col(column).alias(name_name)).where(F.col(name_name).isNotNull()).distinct()
    # Binary order of UTF-8 equals code-point order.
    w = Window.orderBy(F.encode(F.col(name_name), "UTF-8"))
    return names.select(F.row_number().over(w).cast("bigint").alias(id_name), name_name)


# --------------------------------------------------------------------------------------------
# Single operations

def insert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert every product into Product by column list (id, name, first 12 characters of sku)."""
    spec = product_spec(full=False)
    create_table(spark, spec)
    products = Tables(spark, tables_dir).products
    insert(spark, spec, products.select("id", "name", F.substring("sku", 1, 12)),
           ["ProductId", "ProductName", "ProductAssetCode"])
    return spark.table(quote(spec.name))


INSERT_ROWS_SQL = """
SELECT id AS ProductId, name AS ProductName, substr(sku, 1, 12) AS ProductAssetCode, CAST(NULL AS VARCHAR) AS ProductClass
FROM products
"""

# Declared column rules of the shop's customer table.
SHOP_USER_RULES = TableSpec("shop_users", [
    ColumnSpec("id", "bigint", False), ColumnSpec("first_name", "string", False),
    ColumnSpec("last_name", "string", False), ColumnSpec("email", "varchar(60)", False),
    ColumnSpec("city", "string", False), ColumnSpec("age", "bigint", False), ColumnSpec("state", "varchar(25)"),
], ("id",))


def check_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every NOT NULL and length violation of shop_users: (id, column_name, rule)."""
    users = Tables(spark, tables_dir).shop_users
    return check_columns(users, SHOP_USER_RULES, ["id"])


CHECK_COLUMNS_SQL = """
SELECT DISTINCT id, column_name, rule FROM (
  SELECT id, 'first_name' AS column_name, 'not_null' AS rule FROM shop_users WHERE first_name IS NULL
  UNION ALL SELECT id, 'last_name', 'not_null' FROM shop_users WHERE last_name IS NULL
  UNION ALL SELECT id, 'email', 'not_null' FROM shop_users WHERE email IS NULL
  UNION ALL SELECT id, 'city', 'not_null' FROM shop_users WHERE city IS NULL
  UNION ALL SELECT id, 'age', 'not_null' FROM shop_users WHERE age IS NULL
  UNION ALL SELECT id, 'state', 'max_length' FROM shop_users WHERE length(state) > 25
  UNION ALL SELECT id, 'email', 'max_length' FROM shop_users WHERE length(email) > 60
)
"""


def category_rows(products: DataFrame) -> DataFrame:
    """Category rows: one per distinct product category, ids ranked by name."""
    return ranked_names(products, "category", "CategoryId", "CategoryName")


def add_budget_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build Category, then add the nullable MarketingBudget column; returns the table afterwards."""
    spec = TableSpec("Category", [ColumnSpec("CategoryId", "bigint", False), ColumnSpec("CategoryName", "string")],
                     ("CategoryId",), "catalog")
    create_table(spark, spec)
    insert(spark, spec, category_rows(Tables(spark, tables_dir).products))
    add_column(spark, spec, "MarketingBudget", "bigint")
    return spark.table(quote(spec.name))


ADD_COLUMN_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CAST(category AS BLOB)) AS BIGINT) AS CategoryId, category AS CategoryName,
       CAST(NULL AS BIGINT) AS MarketingBudget
FROM (SELECT DISTINCT category FROM products WHERE category IS NOT NULL)
"""


def conform_to_spec(spark: SparkSession, incoming: DataFrame, spec: TableSpec) -> DataFrame:
    """Create ``spec``'s table, conform ``incoming`` to its types (bad text -> NULL) and store it."""
    create_table(spark, spec)
    conform(incoming, spec).write.insertInto(quote(spec.name))
    return spark.table(quote(spec.name))


def user_accounts_spec() -> TableSpec:
    return TableSpec("user_accounts", [ColumnSpec("id", "bigint", False), ColumnSpec("email", "varchar(100)"),
                                       ColumnSpec("age", "smallint"), ColumnSpec("state", "varchar(25)"),
                                       ColumnSpec("created_at", "timestamp")], ("id",), "accounts")


def snapshot_tables(spark: SparkSession, tables_dir: str, name: str = "shop-snapshot",
                    retention: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Copy order_items and inventory_items into a snapshot; returns its manifest."""
    t = Tables(spark, tables_dir)
    return snapshots.snapshot(spark, {"order_items": t.order_items, "inventory_items": t.inventory_items},
                              name, retention)


def order_item_backups(spark: SparkSession, name: str = "order_items", keep: dt.timedelta = dt.timedelta(days=7)) -> Backups:
    """Backups of order_items by the month in which items were created: later events change recent months only."""
    return Backups(spark, name, F.date_format("created_at", "yyyy-MM"), keep)


def restore_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store order_items, snapshot it, drop it and restore it as order_items_restored."""
    from fieldstone.sources.store import replace_table
    t = Tables(spark, tables_dir)
    stored = replace_table(spark, t.order_items, "order_items", "shop")
    snapshots.snapshot(spark, {"order_items": stored}, "order_items-backup")
    snapshots.drop_table(spark, "order_items")
    return snapshots.restore(spark, "order_items-backup", "order_items", "order_items_restored", space="shop")


RESTORE_TABLE_SQL = "SELECT * FROM order_items"


def hr_tables_setup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create regions, countries and departments, insert reference rows, back all three up."""
    t = Tables(spark, tables_dir)
    regions, countries, departments = hr_specs()
    for spec in (regions, countries, departments):
        create_table(spark, spec)
    insert(spark, regions, t.region.select("r_regionkey", "r_name"))
    insert(spark, countries, t.nation.select(F.lpad(F.col("n_nationkey").cast("string"), 2, "0"), "n_name",
                                             "n_regionkey"))
    stored = {s.name: spark.table(quote(s.name)) for s in (regions, countries, departments)}
    manifest = snapshots.snapshot(spark, stored, "hr-backup")
    return manifest.select("table_name", "row_count")


HR_TABLES_SETUP_SQL = """
SELECT 'regions' AS table_name, count(*) AS row_count FROM region
UNION ALL SELECT 'countries', count(*) FROM nation
UNION ALL SELECT 'departments', 0
"""


# --------------------------------------------------------------------------------------------
# Manifest imports

_TYPE_NAMES = {"INT64": "bigint", "STRING(MAX)": "string", "STRING": "string", "BOOL": "boolean",
               "FLOAT64": "double", "DATE": "date", "TIMESTAMP": "timestamp"}


def _column_from_manifest(column: dict) -> ColumnSpec:
    """A manifest column such as {'column_name': 'CustomerId', 'type_name': 'STRING(36) NOT NULL'}."""
    text = column["type_name"].strip()
    nullable = not text.upper().endswith("NOT NULL")
    base = text[: -len("NOT NULL")].strip() if not nullable else text
    upper = base.upper().replace(" ", "")
    if upper in _TYPE_NAMES:
        dtype = _TYPE_NAMES[upper]
    elif upper.startswith("STRING(") and upper.endswith(")"):
        dtype = f"varchar({int(upper[7:-1])})"
    else:
        dtype = base
    return ColumnSpec(column["column_name"], dtype, nullable)


def import_manifest(spark: SparkSession, manifest: dict, specs: dict[str, TableSpec]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Import headerless delimited files per manifest; returns {table: (table rows, rejects)}.

    Each listed table's files are read as text columns in manifest order (empty fields are NULL),
    converted to the declared types, validated against the table's spec and appended. Rejects are
    written apart with a reason: too many or too few fields, text that is no value of the declared
    type, or a broken rule of the table. Rows already stored are skipped, so a rerun loads none twice.
    """
    out = {}
    for entry in manifest["tables"]:
        name = entry["table_name"]
        columns = [_column_from_manifest(c) for c in entry["columns"]]
        text_schema = T.StructType([T.StructField(name, T.StringType(), True) for name in [*(c.name for c in columns), CORRUPT]])
        raw = read_csv(spark, list(entry["file_patterns"]), text_schema, header=False)
        spec = specs[name]
        values = [(c, F.col(f"`{c.name}`").try_cast(c.value_type)) for c in columns]
        fault = F.coalesce(F.when(F.col(CORRUPT).isNotNull(), F.concat(F.lit("wrong number of fields: "), CORRUPT)),
                           *[F.when(F.col(f"`{c.name}`").isNotNull() & value.isNull(), F.concat(F.lit(f"{c.name} is not a {c.type}: "), f"`{c.name}`"))
                             for c, value in values])
        typed = raw.select(*[value.alias(c.name) for c, value in values], fault.alias("_fault"))
        reject_path = version_path(spark, spec.space + "_rejects", name)
        out[name] = import_rows(spark, spec, typed, reject_path, "_fault")
    return out


def customer_manifest(patterns: list[str]) -> dict:
    return {"tables": [{"table_name": "Customer", "file_patterns": patterns, "columns": [
        {"column_name": "CustomerId", "type_name": "STRING(36) NOT NULL"},
        {"column_name": "Name", "type_name": "STRING(MAX) NOT NULL"},
        {"column_name": "Location", "type_name": "STRING(MAX) NOT NULL"}]}]}


def import_customers(spark: SparkSession, patterns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Import customer CSV shards into Customer, which is created where it is missing."""
    spec = customer_spec()
    if not spark.catalog.tableExists(spec.name):
        create_table(spark, spec)
    return import_manifest(spark, customer_manifest(patterns), {"Customer": spec})["Customer"]


def catalog_setup(spark: SparkSession, products: DataFrame, customer_patterns: list[str]) -> DataFrame:
    """Create Portfolio, Category, Product and Customer; fill them; add Category.MarketingBudget.

    Returns one row per table: table_name, row_count, column_names in declared order.
    """
    specs = [portfolio_spec(), category_spec(), product_spec(), customer_spec()]
    for spec in specs:
        create_table(spark, spec)
    portfolio, category, product, customer = specs
    portfolios = ranked_names(products, "department", "PortfolioId", "Name")
    insert(spark, portfolio, portfolios, ["PortfolioId", "Name"])
    # A category belongs to the portfolio of its products' department (the smallest, if several).
    cat_dept = (products.groupBy("category").agg(F.min("department").alias("department"))
                .join(portfolios.withColumnRenamed("Name", "department"), "department", "left"))
    categories = category_rows(products).join(cat_dept.withColumnRenamed("category", "CategoryName"),
                                              "CategoryName", "left")
    insert(spark, category, categories.select("CategoryId", "PortfolioId", "CategoryName"),
           ["CategoryId", "PortfolioId", "CategoryName"])
    prod_rows = (products.join(categories.select(F.col("CategoryName").alias("category"), "CategoryId", "PortfolioId"),
                               "category", "left")
                 .select("id", "CategoryId", "PortfolioId", "name"))
    insert(spark, product, prod_rows, ["ProductId", "CategoryId", "PortfolioId", "ProductName"])
    import_manifest(spark, customer_manifest(customer_patterns), {"Customer": customer})
    add_column(spark, category, "MarketingBudget", "bigint")
    rows = []
    for spec in specs:
        table = spark.table(quote(spec.name))
        rows.append((spec.name, table.count(), table.columns))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, column_names array<string>")
