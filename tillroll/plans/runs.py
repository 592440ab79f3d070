"""Per-country runs: compute a result family for each country and replace its
table ``<family>_<suffix>``.

A run computes each family once for all countries, so that it reads and joins the inputs
once, and then replaces the tables of one country after another.  If a family can't be
computed for all at once, each country computes its own rows.
A failing country keeps its old table and does not stop the others.  Finished countries are recorded in
a progress table, so a restarted run skips them and ends exactly as an
uninterrupted one.
"""

from __future__ import annotations

import dataclasses
import functools
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.baskets import basket_lines
from tillroll.operators.customers import customer_segments
from tillroll.operators.hierarchy import product_scope
from tillroll.operators.stores import store_master, store_typology
from tillroll.plans.purchasing import margin_of_products, margin_products
from tillroll.rules import DEFAULT_COUNTRIES, DEFAULT_SINCE, FAMILIES, CountryRule, country
from tillroll.schemas import SITE_COLUMNS, SIZE_COLUMNS, column_violations, violations
from tillroll.sources.sinks import FileSystem, join_path, move_table, replace_table
from tillroll.sources.tables import Extract
from tillroll.workspace import at_once, materialise

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType([
    T.StructField("family", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


@dataclass(frozen=True)
class SiteTables:
    """The nine site tables read by the store master."""
    sites: DataFrame
    lifecycle: DataFrame
    site_type: DataFrame
    description: DataFrame
    format_link: DataFrame
    formats: DataFrame
    affiliation: DataFrame
    surface: DataFrame
    address: DataFrame

    def as_kwargs(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in dataclasses.fields(self)}


@dataclass
class RunInputs:
    """Everything a run reads: the extract, plus the site tables and store
    size classes, which are kept apart from the sales extract, the SKUs in scope
    where they are written already, and the results that :func:`with_joint_results`
    has computed, with the folder that holds them."""
    extract: Extract
    site_tables: SiteTables | None = None
    sizes: DataFrame | None = None
    since: str = DEFAULT_SINCE
    as_of: str | None = None
    site_since: str | None = None
    scope: DataFrame | None = None
    joint: dict[str, DataFrame] = field(default_factory=dict)
    joint_folder: str | None = None


_SCOPE_TABLES = ("d_product_nomenclature_flat", "nom_sku_all")
# What each family reads of the extract.
FAMILY_TABLES = {
    "marge": ("monthly_sales", "products", "lu_sku", "nom_sku_all"),
    "nom_FMCG": _SCOPE_TABLES,
    "transaction": ("f_basket_detail", "f_basket_header", "d_basket_status", *_SCOPE_TABLES),
    "segmentation": ("d_customer_segmentation",),
    "sites": (),
    "magasins_typologie": (),
}


def require_inputs(inputs: RunInputs, families: Iterable[str]) -> None:
    """Stop before anything is written if a column that the families read is missing or of another type."""
    families = tuple(families)
    found = violations(inputs.extract, dict.fromkeys(t for f in families for t in FAMILY_TABLES.get(f, ())))
    if "sites" in families and inputs.site_tables:
        for name, df in inputs.site_tables.as_kwargs().items():
            found += column_violations(name, df, SITE_COLUMNS[name])
    if "magasins_typologie" in families and inputs.sizes is not None:
        found += column_violations("sizes", inputs.sizes, SIZE_COLUMNS)
    if found:
        raise ValueError("input columns differ: " + "; ".join(f"{t}.{c} is {have or 'missing'}, not {want or 'there'}"
                                                               for t, c, want, have, _ in found))


def table_name(family: str, rule: CountryRule) -> str:
    return f"{family}_{rule.suffix}"


TABLE_COUNTRY = "table_country"


def joint_result(family: str, inputs: RunInputs, rules: Iterable[CountryRule]) -> DataFrame:
    """Rows of a family for the given countries, as their tables hold them, with
    the code of the country whose table takes the row in ``table_country``."""
    x = inputs.extract
    rules = tuple(rules)
    if family == "marge":
        # A country's products decide which sales count for it.
        products = [margin_products(x.products, x.lu_sku, x.nom_sku_all, rule.markets).withColumn(TABLE_COUNTRY, F.lit(rule.code))
                    for rule in rules]
        return margin_of_products(x.monthly_sales, functools.reduce(DataFrame.unionByName, products), inputs.since,
                                  apart=[TABLE_COUNTRY]).drop("country")
    if family == "nom_FMCG":
        rows, column = product_scope(x.d_product_nomenclature_flat, x.nom_sku_all, rules), "country"
    elif family == "transaction":
        scope = inputs.scope
        if scope is None:
            scope = product_scope(x.d_product_nomenclature_flat, x.nom_sku_all, rules)
        rows, column = basket_lines(x.f_basket_detail, x.f_basket_header, x.d_basket_status, scope, rules, inputs.since), "country"
    elif family == "segmentation":
        rows, column = customer_segments(x.d_customer_segmentation, inputs.since), "country"
    elif family == "sites":
        if inputs.site_tables is None:
            raise ValueError("the sites family needs the site tables")
        rows, column = store_master(**inputs.site_tables.as_kwargs(),
                                    since=inputs.site_since or inputs.since, as_of=inputs.as_of), "ctry_code"
    elif family == "magasins_typologie":
        if inputs.sizes is None:
            raise ValueError("the magasins_typologie family needs the size classes")
        rows, column = store_typology(inputs.sizes), "country"
    else:
        raise ValueError(f"unknown family {family!r}")
    return rows.where(F.col(column).isin([r.code for r in rules])).withColumnRenamed(column, TABLE_COUNTRY)


def with_joint_results(inputs: RunInputs, families: Iterable[str], rules: Iterable[CountryRule],
                       folder: str) -> RunInputs:
    """The inputs with the families of these countries computed and written to ``folder``.

    If a family can't be computed for all countries at once, it is left out, and each country
    computes its own rows, so that one country's failure stays its own.
    """
    def computed(family: str) -> DataFrame | None:
        try:
            return materialise(joint_result(family, inputs, rules), join_path(folder, family), (TABLE_COUNTRY,))
        except Exception as exc:
            log.warning("%s is computed country by country, because all at once failed: %s", family, exc)
            return None

    families = tuple(families)
    results = zip(families, at_once(inputs.extract.spark, computed, families))
    return dataclasses.replace(inputs, joint={f: df for f, df in results if df is not None}, joint_folder=folder)


def family_result(family: str, inputs: RunInputs, rule: CountryRule,
                  scope: DataFrame | None = None) -> DataFrame:
    """One country's rows of a result family, as its table holds them."""
    if scope is not None:
        inputs = dataclasses.replace(inputs, scope=scope if "country" in scope.columns
                                     else scope.withColumn("country", F.lit(rule.code)))
    rows = inputs.joint[family] if family in inputs.joint else joint_result(family, inputs, (rule,))
    return rows.where(F.col(TABLE_COUNTRY) == rule.code).drop(TABLE_COUNTRY)


def written_scope(spark: SparkSession, out_root: str, rules: Iterable[CountryRule]) -> DataFrame:
    """The SKUs in scope, as the countries' ``nom_FMCG`` tables hold them."""
    tables = [spark.read.parquet(join_path(out_root, table_name("nom_FMCG", rule)))
              .select(F.lit(rule.code).alias("country"), "prd_sku_unique_code") for rule in rules]
    return functools.reduce(DataFrame.unionByName, tables)


def write_counted(df: DataFrame, path: str) -> int:
    """Replace a Parquet table and return the rows written, counted during the write.

    A failure on the way leaves the old table as it is.
    """
    seen = Observation(f"rows_{uuid.uuid4().hex[:12]}")
    replace_table(df.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    return int(seen.get.get("rows", 0))


def replace_family_table(inputs: RunInputs, out_root: str, family: str, rule: CountryRule,
                         scope: DataFrame | None = None) -> tuple[str, int]:
    name = table_name(family, rule)
    path = join_path(out_root, name)
    df = family_result(family, inputs, rule, scope)
    if family in inputs.joint:
        # The country's rows have a folder of their own, which can become the table.
        written = join_path(inputs.joint_folder, family, f"{TABLE_COUNTRY}={rule.code}")
        if move_table(df.sparkSession, written, path):
            return name, df.sparkSession.read.schema(df.schema).parquet(path).count()
    return name, write_counted(df, path)


def single_country_extract(inputs: RunInputs, out_root: str, family: str = "transaction",
                           suffix: str | None = None, markets: Iterable[str] | None = None,
                           code: str = "ES",
                           countries: tuple[CountryRule, ...] = DEFAULT_COUNTRIES) -> DataFrame:
    """Compute one family for one country and fully replace ``<family>_<suffix>``.

    ``code`` selects the country's rules and rows; ``markets`` feed the margin
    family.  Returns the table as written.
    """
    base = country(code, countries)
    rule = dataclasses.replace(
        base, suffix=suffix or base.suffix,
        markets=tuple(markets) if markets is not None else base.markets)
    require_inputs(inputs, [family])
    name, _ = replace_family_table(inputs, out_root, family, rule)
    return inputs.extract.spark.read.parquet(join_path(out_root, name))


# --- progress of a run ---------------------------------------------------------

def _progress_path(out_root: str, run: str) -> str:
    return join_path(out_root, "_runs", run)


def finished(spark: SparkSession, out_root: str, run: str) -> DataFrame:
    """Manifest rows of the countries a run has already replaced."""
    path = _progress_path(out_root, run)
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(path)


def _record(spark: SparkSession, out_root: str, run: str, rows: list[tuple]) -> None:
    """Append finished tables to the run's progress (one small file per step)."""
    spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
        _progress_path(out_root, run))


def country_run(inputs: RunInputs, out_root: str, run: str,
                families: Iterable[str] = ("transaction",),
                countries: Iterable[CountryRule] = DEFAULT_COUNTRIES,
                scope_from_table: bool = True,
                on_error: Callable[[CountryRule, Exception], None] | None = None) -> DataFrame:
    """Replace each country's tables of ``families``, country by country.

    A country is recorded as finished once all its tables are written; a
    restart of the same ``run`` skips finished countries.  With
    ``scope_from_table`` the transaction family reads the countries'
    ``nom_FMCG`` tables when the run has just written them.  A failing country
    does not stop the others; afterwards the run raises, naming the failed
    countries, unless ``on_error`` takes the failures.  Returns the manifest:
    one row per written table.
    """
    spark = inputs.extract.spark
    families = tuple(families)
    require_inputs(inputs, families)
    done = {r["country"] for r in finished(spark, out_root, run).select("country").distinct().collect()}
    todo = [rule for rule in countries if rule.code not in done]
    failed: list[str] = []
    rows: dict[str, list[tuple]] = {rule.code: [] for rule in todo}
    # Transactions come last, because they read the scope tables.
    steps = [step for step in ([f for f in families if f != "transaction"],
                               [f for f in families if f == "transaction"]) if step]
    # Beside the tables, so that results can be moved to them.
    folder = join_path(out_root, f"_joint-{uuid.uuid4().hex[:12]}")
    try:
        for step in steps:
            left = [rule for rule in todo if rule.code not in failed]
            if left and "transaction" in step and scope_from_table and "nom_FMCG" in families:
                inputs = dataclasses.replace(inputs, scope=written_scope(spark, out_root, left))
            if len(left) > 1:
                inputs = with_joint_results(inputs, step, left, folder)
            for rule in left:
                try:
                    for family in step:
                        name, n = replace_family_table(inputs, out_root, family, rule)
                        rows[rule.code].append((family, rule.code, name, n))
                    if step is steps[-1]:
                        _record(spark, out_root, run, rows[rule.code])
                except Exception as exc:
                    log.warning("country %s failed: %s", rule.code, exc)
                    failed.append(rule.code)
                    if on_error is not None:
                        on_error(rule, exc)
    finally:
        FileSystem(spark, folder).delete(folder)
    if failed and on_error is None:
        raise RuntimeError(f"run {run!r}: countries {', '.join(failed)} failed; the others are "
                           "recorded, so a restart of the same run computes only these")
    return finished(spark, out_root, run)


def transaction_run(inputs: RunInputs, out_root: str, run: str,
                    countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Basket lines for each country, replacing ``transaction_<suffix>``."""
    return (country_run(inputs, out_root, run, ("transaction",), countries)
            .select("country", "table_name", "row_count"))


def full_country_extract(inputs: RunInputs, out_root: str, run: str,
                         countries: Iterable[CountryRule] = DEFAULT_COUNTRIES) -> DataFrame:
    """Every per-country family for every country; the scope table is written
    before the transactions read it."""
    return (country_run(inputs, out_root, run, FAMILIES, countries)
            .select("family", "country", "table_name", "row_count"))
