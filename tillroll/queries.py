"""Ready-to-run queries over one extract folder.

Each function takes a SparkSession and the folder holding the extract's
Parquet tables, and returns a DataFrame.  Jobs that write tables put them
under the shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.functions.predicates import months_since
from tillroll.operators import baskets as B
from tillroll.operators import hierarchy as H
from tillroll.operators import margins as M
from tillroll.operators.joins import bounded_broadcast
from tillroll.operators.label_search import suggest_nodes
from tillroll.operators import products as P
from tillroll.operators import stores as S
from tillroll.operators.customers import customer_segments as segments_of
from tillroll.operators.customers import segment_migration
from tillroll.plans import margin_reviews as MR
from tillroll.plans import purchasing as PR
from tillroll.plans import runs
from tillroll.plans import store_days as SD
from tillroll.plans.customer_reach import customer_reach, store_day_sketches
from tillroll.plans.customer_returns import return_curves
from tillroll.plans.purchase_sequences import frequent_sequences
from tillroll.plans.quarantine import quarantine_lines
from tillroll.rules import (
    DEFAULT_COUNTRIES, DEFAULT_SINCE, MARKET_CURRENCY, all_markets,
)
from tillroll.sources.sinks import join_path, replace_countries, replace_table
from tillroll.sources.tables import Extract
from tillroll.streaming.baskets import store_day_partials
from tillroll.workspace import extract_tag, work_dir

RUN_DATE = "2023-01-01"
REACH_PERIODS = (("2021-01-01", "2021-12-31"), ("2022-02-10", "2022-03-09"), ("2021-07-01", "2022-12-31"))
CODES = tuple(c.code for c in DEFAULT_COUNTRIES)
RULED = tuple(c.code for c in DEFAULT_COUNTRIES if c.valid_statuses)


def _x(spark: SparkSession, root: str) -> Extract:
    return Extract(spark, root)


def output_root(spark: SparkSession, root: str, job: str) -> str:
    return work_dir(spark, extract_tag(root), job)


# --- monthly sales mart --------------------------------------------------------

def purchasing_report(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return PR.purchasing_report(x.monthly_sales, x.products, x.lu_sku, x.suppliers,
                                x.exchange_rates, x.nom_sku_all)


def margin_plan(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return PR.product_margin(x.monthly_sales, x.products, x.lu_sku, x.nom_sku_all)


def replaced_table(spark: SparkSession, root: str, family: str, df: DataFrame, country: str = "country") -> DataFrame:
    """Replace every country's partition of a result table and read it back."""
    path = join_path(output_root(spark, root, "tables"), family)
    replace_table(df, path, (country,))
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def product_margin(spark: SparkSession, root: str) -> DataFrame:
    """The margin of every country, replacing the margin table."""
    return replaced_table(spark, root, "marge", margin_plan(spark, root))


def product_margin_known_sku(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return PR.product_margin(x.monthly_sales, x.products, x.lu_sku, x.nom_sku_all,
                             known_sku=True)


def purchasing_report_calendar(spark: SparkSession, root: str) -> DataFrame:
    return PR.with_calendar(purchasing_report(spark, root))


def purchasing_report_with_margin(spark: SparkSession, root: str) -> DataFrame:
    return PR.with_margin(purchasing_report(spark, root))


def purchasing_report_by_brand(spark: SparkSession, root: str) -> DataFrame:
    return PR.by_brand(purchasing_report(spark, root))


def country_month_margin_eur(spark: SparkSession, root: str) -> DataFrame:
    return PR.country_month_totals(purchasing_report(spark, root))


def holding_margin_summary(spark: SparkSession, root: str) -> DataFrame:
    return PR.holding_summary(purchasing_report(spark, root))


def top_brands_by_margin(spark: SparkSession, root: str) -> DataFrame:
    return PR.top_brands(purchasing_report(spark, root))


def category_margin_rates(spark: SparkSession, root: str) -> DataFrame:
    return PR.category_margin_rates(purchasing_report(spark, root))


def supplier_margin_gaps(spark: SparkSession, root: str) -> DataFrame:
    return MR.supplier_gaps(purchasing_report(spark, root), missing_exchange_rates(spark, root))


def margin_change_drivers(spark: SparkSession, root: str, year: int = 2022) -> DataFrame:
    return MR.margin_drivers(purchasing_report(spark, root), year)


def margin_subtotals(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return MR.margin_subtotals(PR.site_month_margins(x.monthly_sales, x.products, x.lu_sku, x.exchange_rates, x.nom_sku_all))


def conformed_products(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return P.conform_products(x.products, x.lu_sku, all_markets())


def supplier_lists(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return P.supplier_lists(x.monthly_sales, x.suppliers)


def multi_supplier_skus(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return P.multi_supplier_skus(x.monthly_sales, x.suppliers)


def site_month_margin_ladder(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return M.site_month_ladder(x.monthly_sales.where(months_since("id_month_sld", DEFAULT_SINCE)))


def sales_with_eur_rates(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    sales = x.monthly_sales.where(months_since("id_month_sld", DEFAULT_SINCE)).select(
        "sid_country", "id_month_sld", "sid_sku", "sid_ean", "sid_site", "f_sal_amt_wo_tax")
    return M.with_rates(sales, x.exchange_rates)


def missing_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    """Markets and months whose sales find no euro rate (their amounts then
    pass as euros in the purchasing report)."""
    x = _x(spark, root)
    from tillroll.functions.columns import market_currency
    sales = (x.monthly_sales.where(months_since("id_month_sld", DEFAULT_SINCE)
                                   & F.col("sid_country").isin(sorted(MARKET_CURRENCY)))
             .withColumn("currency", market_currency("sid_country")))
    rates = M.month_rates(x.exchange_rates).select("rate_month", "rate_currency").distinct()
    cond = ((sales["id_month_sld"] == rates["rate_month"])
            & (sales["currency"] == rates["rate_currency"]))
    return (sales.join(bounded_broadcast(rates), cond, "left_anti")
            .groupBy("sid_country", "id_month_sld", "currency")
            .agg(F.count(F.lit(1)).alias("sales_rows"),
                 F.sum("f_sal_amt_wo_tax").alias("turnover")))


def duplicate_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return (x.exchange_rates.groupBy("id_month", "id_currency")
            .agg(F.count(F.lit(1)).alias("rate_rows"),
                 F.min("f_exchange_rat_eur").alias("min_rate"),
                 F.max("f_exchange_rat_eur").alias("max_rate"))
            .where(F.col("rate_rows") >= 2))


def orphan_sales_skus(spark: SparkSession, root: str) -> DataFrame:
    """Sales since the cutoff whose SKU has no usable product."""
    x = _x(spark, root)
    usable = (P.conform_products(x.products, x.lu_sku, all_markets())
              .where(F.col("to_keep").eqNullSafe(True)).select("sid_sku").distinct())
    # Summed first, so that a hot SKU is one row before it meets the products.
    return (x.monthly_sales.where(months_since("id_month_sld", DEFAULT_SINCE))
            .groupBy("sid_country", "sid_sku")
            .agg(F.count(F.lit(1)).alias("sales_rows"),
                 F.sum("f_sal_amt_wo_tax").alias("turnover"))
            .join(usable, "sid_sku", "left_anti")
            .select("sid_country", "sid_sku", "sales_rows", "turnover"))


# --- product hierarchies ----------------------------------------------------------

def scope_plan(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return H.product_scope(x.d_product_nomenclature_flat, x.nom_sku_all)


def fmcg_product_scope(spark: SparkSession, root: str) -> DataFrame:
    """The FMCG scope of every country, written as one partition per country
    (replacing each country's previous scope) and read back."""
    path = join_path(output_root(spark, root, "tables"), "nom_FMCG")
    scope = scope_plan(spark, root)
    replace_countries(scope, path, CODES)
    # Read with the plan's schema, so that a table with no rows still reads.
    return spark.read.schema(scope.schema).parquet(path).select(*H.SCOPE_COLUMNS)


def local_to_group_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return H.local_to_group(x.d_product_nomenclature_flat, x.nom_sku_all)


def unmatched_local_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return H.unmatched_local(x.d_product_nomenclature_flat, x.nom_sku_all)


def group_node_suggestions(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return suggest_nodes(x.d_product_nomenclature_flat, x.nom_sku_all)


def multi_row_scope_skus(spark: SparkSession, root: str) -> DataFrame:
    return H.multi_row_scope(scope_plan(spark, root))


def active_item_scope(spark: SparkSession, root: str) -> DataFrame:
    """The scope with every SKU's items that are on sale at the run date."""
    x = _x(spark, root)
    return H.active_item_scope(scope_plan(spark, root), x.d_product_item, x.d_product_sku, RUN_DATE)


# --- baskets -------------------------------------------------------------------

def lines_plan(spark: SparkSession, root: str, **options) -> DataFrame:
    """Basket lines of every country, with the scope computed in the same plan."""
    x = _x(spark, root)
    return B.basket_lines(x.f_basket_detail, x.f_basket_header, x.d_basket_status,
                          scope_plan(spark, root), **options)


def basket_lines(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines of every country: reads the scope table just written,
    replaces each country's partition of the transaction table and returns
    the table read back."""
    x = _x(spark, root)
    scope = fmcg_product_scope(spark, root)
    lines = B.basket_lines(x.f_basket_detail, x.f_basket_header, x.d_basket_status, scope)
    path = join_path(output_root(spark, root, "tables"), "transaction")
    replace_countries(lines, path, CODES)
    return spark.read.schema(lines.schema).parquet(path).select(*B.LINE_COLUMNS)


def basket_lines_distinct_scope(spark: SparkSession, root: str) -> DataFrame:
    return lines_plan(spark, root, dedupe_scope=True)


def basket_lines_sale_date(spark: SparkSession, root: str) -> DataFrame:
    hu = tuple(c for c in DEFAULT_COUNTRIES if c.code == "HU")
    return lines_plan(spark, root, countries=hu, date_basis="sale")


def basket_lines_item_scope(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return B.item_scoped_lines(x.f_basket_detail, x.f_basket_header, x.d_basket_status,
                               active_item_scope(spark, root))


def valid_basket_status(spark: SparkSession, root: str) -> DataFrame:
    return B.valid_baskets(_x(spark, root).d_basket_status)


def item_product_ids(spark: SparkSession, root: str) -> DataFrame:
    return B.item_product_ids(_x(spark, root).f_basket_detail)


def orphan_basket_lines(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return B.orphan_lines(x.f_basket_detail, x.f_basket_header)


def late_ingested_lines(spark: SparkSession, root: str) -> DataFrame:
    return B.ingestion_lag(_x(spark, root).f_basket_detail)


def store_state_at_sale(spark: SparkSession, root: str) -> DataFrame:
    x = _x(spark, root)
    return SD.sales_with_status(lines_plan(spark, root), x.d_site, x.d_site_lifecycle)


def unusual_store_days(spark: SparkSession, root: str) -> DataFrame:
    return SD.unusual_days(store_day_partials(_x(spark, root).f_basket_detail))


def customer_reach_sketches(spark: SparkSession, root: str, periods: tuple[tuple[str, str], ...] = REACH_PERIODS) -> DataFrame:
    """Distinct customers of each period, from the stored summaries that this run replaces."""
    return customer_reach(replaced_table(spark, root, "customer_reach", store_day_sketches(lines_plan(spark, root))), periods)


def till_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Sound till lines in a clean table, the others in a quarantine, and how many went where."""
    x, out = _x(spark, root), output_root(spark, root, "till_lines")
    return quarantine_lines(x.f_basket_detail, x.f_basket_header, join_path(out, "clean"), join_path(out, "quarantine"))


def customer_return_curves(spark: SparkSession, root: str, as_of: str = "2022-12-31") -> DataFrame:
    return return_curves(lines_plan(spark, root), segments_plan(spark, root), as_of)


def segment_propensity_model(spark: SparkSession, root: str) -> DataFrame:
    """Churn and price-sensitivity propensity of every identified customer,
    learnt from published segments and basket behaviour before the run date."""
    from tillroll.plans.propensity import segment_propensity
    features = join_path(_fresh(spark, root, "segment_propensity"), "features")
    return segment_propensity(lines_plan(spark, root), segments_plan(spark, root),
                              RUN_DATE, features)


def purchase_sequences(spark: SparkSession, root: str) -> DataFrame:
    histories = join_path(_fresh(spark, root, "purchase_sequences"), "histories")
    return frequent_sequences(lines_plan(spark, root), RULED, histories)


# --- customers and stores ----------------------------------------------------------

def segments_plan(spark: SparkSession, root: str) -> DataFrame:
    return segments_of(_x(spark, root).d_customer_segmentation)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """The segment memberships of every country, replacing the segmentation table."""
    return replaced_table(spark, root, "segmentation", segments_plan(spark, root))


def customer_segment_migration(spark: SparkSession, root: str, before: str = "2022-01-01",
                               after: str = "2022-12-01") -> DataFrame:
    return segment_migration(segments_plan(spark, root), before, after)


def open_sites_since(spark: SparkSession, root: str) -> DataFrame:
    return S.open_since(_x(spark, root).d_site_lifecycle)


def current_site_status(spark: SparkSession, root: str) -> DataFrame:
    return S.current_site_status(_x(spark, root).d_site_lifecycle, RUN_DATE)


# --- runs ------------------------------------------------------------------------

def run_inputs(spark: SparkSession, root: str, **kw) -> runs.RunInputs:
    return runs.RunInputs(_x(spark, root), **kw)


def single_country_extract(spark: SparkSession, root: str) -> DataFrame:
    """Basket lines of Spain replacing ``transaction_esp``."""
    out = output_root(spark, root, "single_country_extract")
    return runs.single_country_extract(run_inputs(spark, root), out, "transaction", "esp",
                                       ["ES_GPS"], "ES")


def six_country_transaction_run(spark: SparkSession, root: str) -> DataFrame:
    """The six transaction tables of one complete run, with its manifest."""
    import uuid
    out = output_root(spark, root, "six_country_transaction_run")
    return runs.transaction_run(run_inputs(spark, root), out, f"run-{uuid.uuid4().hex[:8]}")


def input_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the required input columns and types (empty when all pass)."""
    rows = schemas.violations(_x(spark, root))
    schema = T.StructType([T.StructField(n, T.StringType()) for n in
                           ("table_name", "column_name", "expected_type", "found_type", "problem")])
    return spark.createDataFrame(rows, schema)


# --- exports -----------------------------------------------------------------------

def _fresh(spark: SparkSession, root: str, job: str) -> str:
    import uuid
    return join_path(output_root(spark, root, job), uuid.uuid4().hex[:12])


def export_shards(spark: SparkSession, root: str) -> DataFrame:
    """The product margin as headerless gzip shards, decoded back."""
    from tillroll.sources.sinks import read_delimited, write_shards
    df = margin_plan(spark, root)
    path = _fresh(spark, root, "export_shards")
    write_shards(df, path)
    return read_delimited(spark, path, df.schema, header=False)


def export_single_csv(spark: SparkSession, root: str) -> DataFrame:
    """The suppliers table as one gzip file with one header line, decoded back."""
    from tillroll.sources.sinks import read_delimited, write_single_file
    df = _x(spark, root).suppliers.select(
        "sid_activity_department", "id_activity_department", "ds_activity_department")
    target = join_path(_fresh(spark, root, "export_single_csv"), "suppliers.csv.gz")
    write_single_file(df, target)
    return read_delimited(spark, target, df.schema, header=True)
