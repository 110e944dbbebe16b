"""The refresh pipeline: land the sources into a raw layer, check them, build
and store the staging table, publish reporting relations, export extracts.

Every output is written to a fresh folder and only then registered in the
catalog and recorded in the refresh log, so an output either exists whole or
not at all. The log lives in the warehouse folder, which makes a refresh
resumable from another process: a rerun re-registers logged outputs and
starts at the first unfinished step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.plans import analyses
from salescope.plans.enrichment import SALES_COLUMNS, enrich_sales, layout_writer, sales_from
from salescope.plans.quality import quality_report
from salescope.plans.star import dim_customer, dim_date
from salescope.sources.csv_export import READ_OPTIONS, export_csv, ingest_csv, read_csv, upper_names
from salescope.sources.tables import SourceTables
from salescope.sources.warehouse import LAYERS, Warehouse

# Source tables and their names in the raw layer and in reconciliation reports.
LANDED = (("raw_orders", "orders", "ORDERS"), ("raw_lineitems", "lineitem", "LINEITEM"),
          ("raw_customers", "customer", "CUSTOMER"), ("raw_products", "part", "PART"))
MATCH, MISMATCH = "MATCH - OK", "MISMATCH - INVESTIGATE"

DIM_CUSTOMER_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("customer_name", T.StringType()),
    T.StructField("market_segment", T.StringType()), T.StructField("nation_id", T.IntegerType())])
DIM_DATE_SCHEMA = T.StructType([
    T.StructField("order_date", T.DateType()), T.StructField("year", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()), T.StructField("month", T.IntegerType()),
    T.StructField("month_name", T.StringType()), T.StructField("day", T.IntegerType()),
    T.StructField("month_start", T.DateType()), T.StructField("quarter_start", T.DateType()),
    T.StructField("quarter_label", T.StringType())])


def _attempt(base: str) -> str:
    return f"{base}/{uuid.uuid4().hex[:12]}"


def reconcile(source: dict[str, DataFrame], landed: dict[str, DataFrame]) -> DataFrame:
    """Row counts per table in the source and the landed copy, and whether they match."""
    def counts(tables: dict[str, DataFrame], col: str) -> DataFrame:
        parts = [df.agg(F.count(F.lit(1)).alias(col)).withColumn("table_name", F.lit(name))
                 for name, df in tables.items()]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    j = counts(source, "source_rows").join(counts(landed, "raw_rows"), "table_name")
    status = F.when(F.col("source_rows") == F.col("raw_rows"), MATCH).otherwise(MISMATCH)
    return j.select("table_name", "source_rows", "raw_rows", status.alias("validation_status")) \
            .orderBy("table_name")


def land_table(wh: Warehouse, df: DataFrame, name: str) -> str:
    """Copy ``df`` unchanged into the raw layer; refuses to replace an existing table."""
    if wh.exists("raw", name):
        raise FileExistsError(f"raw table {name} already exists; landing never replaces it")
    path = _attempt(wh.location("raw", name))
    df.write.mode("errorifexists").parquet(path)
    wh.spark.catalog.createTable(wh.qualified("raw", name), path=path, source="parquet")
    return path


def land_sources(tables: SourceTables, wh: Warehouse) -> DataFrame:
    """Land the four sources and reconcile their row counts."""
    wh.create_layers()
    source, landed = {}, {}
    for src, name, label in LANDED:
        df = tables.read(src)
        land_table(wh, df, name)
        source[label] = df
        landed[label] = wh.table("raw", name)
    return reconcile(source, landed)


def store_staging(sales: DataFrame, wh: Warehouse) -> DataFrame:
    """Store the enriched table as the staging table, replacing any earlier copy.

    The new copy is written whole before it takes the name, so a failed write
    leaves the earlier one in place. The name is free for a moment while it passes
    on, so readers must wait for the refresh to end. Laid out by year and segment so filters on them skip folders.
    """
    wh.create_layers(("staging",))
    name = wh.qualified("staging", "sales_enriched")
    path = _attempt(wh.location("staging", "sales_enriched"))
    written = wh.qualified("staging", f"sales_enriched_{uuid.uuid4().hex[:8]}")
    layout_writer(sales).mode("errorifexists").option("path", path).format("parquet").saveAsTable(written)
    wh.spark.sql(f"DROP TABLE IF EXISTS {name}")
    wh.spark.sql(f"ALTER TABLE {written} RENAME TO {name}")
    return wh.table("staging", "sales_enriched").select(*SALES_COLUMNS)


# The relations that reporting tools read, in the order of publication.
VIEWS = ("fact_sales", "dim_customer", "dim_product", "dim_date", "vw_revenue_monthly", "vw_product_performance", "vw_customer_kpi")


def create_view(wh: Warehouse, name: str, text: str) -> None:
    """Define ``name`` in the reporting layer as the query ``text``, in which ``{layer}`` stands for a layer's database."""
    view = wh.qualified("reporting", name)
    if wh.exists("reporting", name) and wh.spark.catalog.getTable(view).tableType != "VIEW":
        wh.spark.sql(f"DROP TABLE {view}")
    wh.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {text.format(**{layer: f'`{wh.database(layer)}`' for layer in LAYERS})}")


def create_views(wh: Warehouse) -> None:
    """Define the reporting views in the catalog, replacing earlier relations of these names.

    The star views read the raw layer and the aggregate ones the stored staging
    table, each time they are queried, so they show new rows without another publication.
    """
    wh.create_layers(("reporting",))
    for name in VIEWS:
        create_view(wh, name, (Path(__file__).parent / "views" / f"{name}.sql").read_text())


def publish(wh: Warehouse) -> DataFrame:
    """Publish the seven reporting views; returns each one's row count as queried by name."""
    create_views(wh)
    rows = [(name, wh.table("reporting", name).count()) for name in VIEWS]
    return wh.spark.createDataFrame(rows, "relation_name string, row_count bigint")


def replace_table(wh: Warehouse, df: DataFrame, layer: str, name: str) -> str:
    """Write ``df`` to a fresh folder, then point the catalog name at it."""
    path = _attempt(wh.location(layer, name))
    df.write.mode("errorifexists").parquet(path)
    wh.spark.sql(f"DROP TABLE IF EXISTS {wh.qualified(layer, name)}")
    wh.spark.catalog.createTable(wh.qualified(layer, name), path=path, source="parquet")
    return path


# The five analyses and the revenue column of each result.
ANALYSES = {
    "mom_revenue_growth": (analyses.month_over_month_growth, "total_revenue"),
    "promotion_effectiveness": (analyses.tier_effectiveness, "total_net_revenue"),
    "top_product_ranking": (analyses.product_ranking, "total_revenue"),
    "customer_lifetime_value": (analyses.lifetime_value, "lifetime_revenue"),
    "monthly_revenue_anomalies": (analyses.revenue_anomalies, "monthly_revenue"),
}


def store_analyses(wh: Warehouse) -> DataFrame:
    """Run the five analyses on the stored staging table and keep each result as a
    reporting table, replacing an earlier one; returns rows and revenue of each."""
    wh.create_layers(("reporting",))
    sales, summary = wh.table("staging", "sales_enriched"), None
    for name, (analysis, revenue) in ANALYSES.items():
        replace_table(wh, analysis(sales), "reporting", name)
        one = wh.table("reporting", name).agg(
            F.lit(name).alias("analysis_name"), F.count(F.lit(1)).alias("row_count"),
            F.sum(revenue).cast(T.DecimalType(38, 2)).alias("total_revenue"))
        summary = one if summary is None else summary.unionByName(one)
    return summary


def load_csv_sources(wh: Warehouse, folder: str, schemas: dict[str, T.StructType]) -> None:
    """Load ``folder``/<source table> (CSV with an upper-case header) for each source
    into typed raw tables. Values of the wrong type become null; their rows stay."""
    wh.create_layers(("raw",))
    for source, name, _ in LANDED:
        land_table(wh, ingest_csv(wh.spark, f"{folder}/{source}", schemas[source], header_case="upper"), name)


def export_dim_customer(customers: DataFrame, path: str) -> DataFrame:
    """Customer dimension as CSV; returns the rows read back."""
    export_csv(dim_customer(customers), path)
    return read_csv(customers.sparkSession, path, DIM_CUSTOMER_SCHEMA)


def export_dim_date(orders: DataFrame, path: str) -> DataFrame:
    """Observed-date dimension as CSV sorted by date (null date last); returns
    the rows read back. The sort range-partitions the dates, so part files are
    in date order."""
    export_csv(dim_date(orders).orderBy(F.col("order_date").asc_nulls_last()), path)
    return read_csv(orders.sparkSession, path, DIM_DATE_SCHEMA)


def figures(df: DataFrame) -> DataFrame:
    """One row: row_count, column_count, null_values and text_characters (code points in all string columns)."""
    texts = [F.coalesce(F.sum(F.char_length(f.name)), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).alias("column_count"),
                  sum((F.count_if(F.col(c).isNull()) for c in df.columns), F.lit(0)).cast("long").alias("null_values"),
                  sum(texts, F.lit(0)).cast("long").alias("text_characters"))


def export_layers(wh: Warehouse) -> DataFrame:
    """Export all tables and views of the three layers as CSV; returns the figures of each as read back.

    The newest files of a relation are those of the table of its name
    (``raw_orders``) in the export layer. An export that fails leaves the earlier one in place.
    """
    wh.create_layers(("export",))
    relations = [*(("raw", name) for _, name, _ in LANDED), ("staging", "sales_enriched"), *(("reporting", name) for name in VIEWS)]
    written = {}
    for layer, name in relations:
        df = wh.table(layer, name)
        df = df.select(*SALES_COLUMNS) if layer == "staging" else df
        written[layer, name] = df.schema, _attempt(wh.location("export", f"{layer}_{name}"))
        export_csv(df, written[layer, name][1])
    summary = None
    for (layer, name), (schema, path) in written.items():
        table = wh.qualified("export", f"{layer}_{name}")
        wh.spark.sql(f"DROP TABLE IF EXISTS {table}")
        wh.spark.catalog.createTable(table, path=path, source="csv", schema=upper_names(schema), **READ_OPTIONS)
        one = figures(wh.spark.table(table)).select(F.lit(f"{layer}.{name}").alias("relation_name"), "*")
        summary = one if summary is None else summary.unionByName(one)
    return summary


REFRESH_STEPS = ("land", "check", "stage", "publish", "export")
LOG_SCHEMA = T.StructType([
    T.StructField("step", T.StringType()), T.StructField("relation_name", T.StringType()),
    T.StructField("path", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("finished_at", T.TimestampNTZType())])


class Refresh:
    """The whole refresh for one data location into one warehouse."""

    def __init__(self, spark: SparkSession, data_root: str, wh: Warehouse):
        self.spark = spark
        self.tables = SourceTables(spark, data_root)
        self.wh = wh

    @property
    def _log_path(self) -> str:
        return f"{self.wh.root}/_refresh_log"

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], LOG_SCHEMA)

    def _record(self, step: str, outputs: list[tuple[str, str | None, int]]) -> None:
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(step, rel, path, count, now) for rel, path, count in outputs] or \
               [(step, None, None, None, now)]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path)

    def finished_steps(self) -> set[str]:
        return {r.step for r in self.log().select("step").distinct().collect()}

    def _restore_catalog(self) -> None:
        """Re-register logged tables (the catalog may not outlive a session)."""
        self.wh.create_layers()
        for r in self.log().where(F.col("path").isNotNull()).collect():
            layer, _, name = r.relation_name.partition(".")
            if layer in ("raw", "staging") and not self.wh.exists(layer, name):
                self.spark.catalog.createTable(self.wh.qualified(layer, name), path=r.path,
                                               source="parquet")
                if layer == "staging":
                    self.spark.catalog.recoverPartitions(self.wh.qualified(layer, name))
        if "publish" in self.finished_steps():
            create_views(self.wh)

    def _count(self, layer: str, name: str) -> int:
        return self.wh.table(layer, name).count()

    def step_land(self):
        outputs = []
        for src, name, _ in LANDED:
            if not self.wh.exists("raw", name):
                land_table(self.wh, self.tables.read(src), name)
            path = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.wh.qualified('raw', name)}") \
                .where("col_name = 'Location'").first().data_type
            outputs.append((f"raw.{name}", path, self._count("raw", name)))
        report = reconcile({label: self.tables.read(src) for src, _, label in LANDED}, {label: self.wh.table("raw", name) for _, name, label in LANDED})
        report.write.parquet(_attempt(f"{self.wh.root}/checks/row_counts"))
        if wrong := report.where(F.col("validation_status") != MATCH).collect():
            raise ValueError(f"landed row counts differ from the source: {wrong}")
        return outputs

    def step_check(self):
        report, dups = quality_report(self.wh.table("raw", "orders"))
        base = f"{self.wh.root}/checks/{uuid.uuid4().hex[:12]}"
        report.write.parquet(f"{base}/order_profile")
        dups.write.parquet(f"{base}/repeated_order_keys")
        return [("check.order_profile", None, 1)]

    def step_stage(self):
        raw = self.wh
        sales = enrich_sales(raw.table("raw", "orders"), raw.table("raw", "lineitem"),
                             raw.table("raw", "customer"), raw.table("raw", "part"))
        stored = store_staging(sales, self.wh)
        path = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.wh.qualified('staging', 'sales_enriched')}") \
            .where("col_name = 'Location'").first().data_type
        return [("staging.sales_enriched", path, stored.count())]

    def step_publish(self):
        return [(f"reporting.{r.relation_name}", None, r.row_count) for r in publish(self.wh).collect()]

    def step_export(self):
        base = f"{self.wh.root}/export"
        customers = export_dim_customer(self.wh.table("raw", "customer"), _attempt(f"{base}/dim_customer"))
        dates = export_dim_date(self.wh.table("raw", "orders"), _attempt(f"{base}/dim_date"))
        return [("export.dim_customer", None, customers.count()), ("export.dim_date", None, dates.count())]

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run every unfinished step in order; ``stop_after`` ends the run early
        (as a stop would). Returns each output with its row count."""
        self._restore_catalog()
        done = self.finished_steps()
        for step in REFRESH_STEPS:
            if step not in done:
                self._record(step, getattr(self, f"step_{step}")())
            if step == stop_after:
                break
        return self.outputs()

    def outputs(self) -> DataFrame:
        return self.log().where(F.col("relation_name").isNotNull()
                                & ~F.col("relation_name").startswith("check.")) \
                         .select("relation_name", "row_count")


# Jobs over a data location; each uses a fresh warehouse.

def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land the four sources into a raw layer and reconcile row counts."""
    return land_sources(SourceTables(spark, root), Warehouse.fresh(spark, "raw_landing"))


def sales_enriched_build(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the enriched sales table; returns the stored rows."""
    t = SourceTables(spark, root)
    sales = enrich_sales(t.orders, t.lineitems, t.customers, t.products)
    return store_staging(sales, Warehouse.fresh(spark, "sales_enriched_build"))


def analysis_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Build the enriched sales table once and keep the five analyses of it as tables."""
    wh = Warehouse.fresh(spark, "analysis_refresh")
    store_staging(sales_from(SourceTables(spark, root)), wh)
    return store_analyses(wh)


def _landed_and_staged(spark: SparkSession, root: str, job: str) -> Warehouse:
    wh = Warehouse.fresh(spark, job)
    land_sources(SourceTables(spark, root), wh)
    store_staging(enrich_sales(wh.table("raw", "orders"), wh.table("raw", "lineitem"),
                               wh.table("raw", "customer"), wh.table("raw", "part")), wh)
    return wh


def reporting_publish(spark: SparkSession, root: str) -> DataFrame:
    """Land, stage and publish the seven reporting relations; returns their row counts."""
    return publish(_landed_and_staged(spark, root, "reporting_publish"))


def layer_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Every table and view of the three layers as CSV; returns what the files hold."""
    wh = _landed_and_staged(spark, root, "layer_csv_export")
    create_views(wh)
    return export_layers(wh)


def dim_customer_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the customer dimension as CSV; returns it read back."""
    wh = Warehouse.fresh(spark, "dim_customer_export")
    return export_dim_customer(SourceTables(spark, root).customers, f"{wh.root}/dim_customer")


def dim_date_export(spark: SparkSession, root: str) -> DataFrame:
    """Export the date dimension as CSV; returns it read back."""
    wh = Warehouse.fresh(spark, "dim_date_export")
    return export_dim_date(SourceTables(spark, root).orders, f"{wh.root}/dim_date")


def end_to_end_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The whole refresh, stopped after staging and resumed, as after a stop."""
    wh = Warehouse.fresh(spark, "end_to_end_refresh")
    Refresh(spark, root, wh).run(stop_after="stage")
    return Refresh(spark, root, wh).run()
