"""Repairs of a warehouse between loads: source deletes, restores, and country spellings.

Each repair writes the new versions of all tables it changes before it
shows any of them, and keeps what it removes or overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.quality import with_common_spelling
from tidemark.schemas import CUSTOMERS, PRODUCTS, TABLE_SCHEMAS, WAREHOUSE_TABLES
from tidemark.session import unique_suffix
from tidemark.sources.store import Warehouse

#: What a backup must hold to restore the warehouse.
RESTORED_TABLES = (*WAREHOUSE_TABLES, "high_water_mark")


class EmptySource(ValueError):
    """A source table has no rows, which looks like a failed export and not like deleted customers."""


class IncompleteBackup(ValueError):
    """A backup lacks one of the tables to restore."""


def removed_table(name: str) -> str:
    """Archive of the rows removed from table ``name``."""
    return f"removed_{name}"


def propagate_source_deletes(warehouse: Warehouse, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Remove dimension rows whose id the source no longer has, with their sales.

    Removed rows are first appended to archive tables with a run id, so a run
    that dies in between loses nothing.  Returns table name, customer id and
    product id of every removed row.
    """
    for entity, source in ((CUSTOMERS, customers), (PRODUCTS, products)):
        if source.isEmpty():
            raise EmptySource(entity.source)
    run = F.lit(unique_suffix())

    def archived(name: str, rows: DataFrame) -> DataFrame:
        warehouse.append(removed_table(name), rows.withColumn("removal", run))
        return warehouse.read(removed_table(name)).where(F.col("removal") == run)

    versions, gone = [], {}
    for entity, source in ((CUSTOMERS, customers), (PRODUCTS, products)):
        known = source.select("id").distinct()
        dimension = warehouse.read(entity.target)
        gone[entity] = archived(entity.target, dimension.join(known, "id", "left_anti"))
        versions.append(warehouse.write_version(entity.target, dimension.join(known, "id", "left_semi")))
    fact = warehouse.read("dwh_fact_sales")
    lost = fact
    for entity, column in ((CUSTOMERS, "customer_id"), (PRODUCTS, "product_id")):
        ids = gone[entity].select(F.col("id").alias(column), F.lit(True).alias(f"no_{column}"))
        lost = lost.join(ids, column, "left")
    without = F.coalesce("no_customer_id", "no_product_id").isNotNull()
    lost_rows = archived("dwh_fact_sales", lost.where(without).select(*fact.columns))
    versions.append(warehouse.write_version("dwh_fact_sales", lost.where(~without).select(*fact.columns)))
    warehouse.switch(versions)

    none = F.lit(None).cast("bigint")
    return (gone[CUSTOMERS].select(F.lit("dwh_dim_customers").alias("table_name"), F.col("id").alias("customer_id"),
                                   none.alias("product_id"))
            .unionByName(gone[PRODUCTS].select(F.lit("dwh_dim_products").alias("table_name"),
                                               none.alias("customer_id"), F.col("id").alias("product_id")))
            .unionByName(lost_rows.select(F.lit("dwh_fact_sales").alias("table_name"), "customer_id", "product_id")))


UNDONE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_before", T.LongType()),
    T.StructField("rows_after", T.LongType()),
    T.StructField("undone_rows", T.LongType()),
])


def restore(warehouse: Warehouse, backup: str) -> DataFrame:
    """Put the star tables and marks back as they are in the folder ``backup``, all together.

    Returns for each table its rows before and after, and how many rows from
    before the backup lacks.  The backup is only read.
    """
    spark = warehouse.spark
    context = spark.sparkContext
    for name in RESTORED_TABLES:
        path = context._jvm.org.apache.hadoop.fs.Path(f"{backup}/{name}")
        if not path.getFileSystem(context._jsc.hadoopConfiguration()).exists(path):
            raise IncompleteBackup(f"{backup} has no {name}")
    report, versions = [], []
    for name in RESTORED_TABLES:
        now, then = warehouse.read(name), spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{backup}/{name}")
        columns = now.columns
        surplus = (now.withColumn("n", F.lit(1)).unionByName(then.withColumn("n", F.lit(-1)))
                   .groupBy(*columns).agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("before"))
                   .agg(F.sum("before").alias("before"), F.sum(F.greatest("n", F.lit(0))).alias("undone")).first())
        versions.append(warehouse.write_version(name, then, restored=True))
        report.append((name, surplus["before"] or 0, versions[-1].rows, surplus["undone"] or 0))
    warehouse.switch(versions)
    return spark.createDataFrame(report, UNDONE_SCHEMA)


def standardise_countries(warehouse: Warehouse) -> DataFrame:
    """Write each country of the customer dimension the way most of its rows do.

    The changed rows are kept in the table ``respelled_countries``, with their
    old value and a run id that starts with the time, so the change can be undone.  Returns those of this run.
    """
    customers = warehouse.read(CUSTOMERS.target)
    spelled = with_common_spelling(customers)
    run = F.lit(unique_suffix())
    changed = spelled.where(F.col("country") != F.col("new_country"))
    warehouse.append("respelled_countries", changed.select(
        "id", F.col("country").alias("old_country"), "new_country", run.alias("respelling")))
    done = warehouse.read("respelled_countries").where(F.col("respelling") == run)
    new = spelled.withColumn("country", F.col("new_country")).select(*customers.columns)
    warehouse.replace(CUSTOMERS.target, new)
    return done.select("id", "old_country", "new_country")
