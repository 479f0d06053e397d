"""Table upkeep and spec-driven loading jobs over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starlane.operators.layout import file_stats
from starlane.plans.pipeline import SpecError, TableSpec, bronze_specs, load_table, validate_spec
from starlane.session import new_work_folder
from starlane.sources.feeds import read_feeds
from starlane.sources.tables import TableStore


def table_file_stats(spark: SparkSession, root: str, table: str = "order_items") -> DataFrame:
    """Per stored file of a table: size, rows, and each column's min, max and NULL count."""
    return file_stats(spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet"))


def spec_driven_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the nine bronze tables from their specs twice: first loads, then increments.

    Every spec is validated before any write, and an invalid spec (unknown
    strategy) is refused. Returns per table the spec's strategy, what each
    run did and the rows stored after both runs.
    """
    bad = TableSpec("brands", "bronze", "upsert_all", first=lambda: None)
    try:
        validate_spec(bad)
    except SpecError:
        pass
    else:
        raise AssertionError("a spec with an unknown strategy was accepted")
    store = TableStore(spark, new_work_folder(spark, "spec-loads"))
    specs = bronze_specs(read_feeds(spark, root))
    for spec in specs:
        validate_spec(spec)
    first = {s.name: load_table(store, s) for s in specs}
    second = {s.name: load_table(store, s) for s in specs}
    counts = store.row_counts([("bronze", s.name) for s in specs])
    rows = [(s.name, s.strategy, first[s.name], second[s.name], n) for s, n in zip(specs, counts)]
    return spark.createDataFrame(
        rows, "table_name string, strategy string, first_run string, second_run string, row_count bigint"
    )



