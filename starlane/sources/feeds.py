"""The nine raw feeds of the store chain and their declared schemas.

Feeds are read with these schemas, never inferred: inference would turn
postal codes such as ``01234`` into numbers and make a text ``NULL`` marker
turn a numeric column into text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _S, _D, _DT, _TS = T.LongType(), T.StringType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


FEED_SCHEMAS: dict[str, T.StructType] = {
    "brands": _schema(("brand_id", _L), ("brand_name", _S)),
    "categories": _schema(("category_id", _L), ("category_name", _S)),
    "stores": _schema(
        ("store_id", _L), ("store_name", _S), ("phone", _S), ("email", _S),
        ("street", _S), ("city", _S), ("state", _S), ("zip_code", _S),
    ),
    "staffs": _schema(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("phone", _S), ("active", _L), ("store_id", _L), ("manager_id", _L),
    ),
    "products": _schema(
        ("product_id", _L), ("product_name", _S), ("brand_id", _L), ("category_id", _L),
        ("model_year", _L), ("list_price", _D), ("landed_at", _TS),
    ),
    "customers": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("phone", _S), ("city", _S), ("state", _S), ("zip_code", _S), ("landed_at", _TS),
    ),
    "store_orders": _schema(
        ("order_id", _L), ("customer_id", _L), ("order_status", _L), ("order_date", _DT),
        ("shipped_date", _DT), ("staff_id", _L), ("store_id", _L), ("landed_at", _TS),
    ),
    "order_items": _schema(
        ("order_id", _L), ("item_id", _L), ("product_id", _L), ("quantity", _L),
        ("list_price", _D), ("discount", _D), ("landed_at", _TS),
    ),
    "stocks": _schema(("store_id", _L), ("product_id", _L), ("quantity", _L), ("landed_at", _TS)),
}

FEED_NAMES: tuple[str, ...] = (
    "brands", "categories", "products", "staffs", "stores",
    "stocks", "customers", "store_orders", "order_items",
)

# Natural key of each feed: the columns that identify one thing.
FEED_KEYS: dict[str, tuple[str, ...]] = {
    "brands": ("brand_id",),
    "categories": ("category_id",),
    "products": ("product_id",),
    "staffs": ("staff_id",),
    "stores": ("store_id",),
    "stocks": ("store_id", "product_id"),
    "customers": ("customer_id",),
    "store_orders": ("order_id",),
    "order_items": ("order_id", "item_id", "product_id"),
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``.

    Feed tables are projected onto their declared column order so downstream
    code never depends on the file's column order.
    """
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    schema = FEED_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def read_feeds(spark: SparkSession, root: str, names=FEED_NAMES) -> dict[str, DataFrame]:
    """Read several feed tables from one folder, keyed by feed name."""
    return {name: read_table(spark, root, name) for name in names}
