"""Required columns of every input table.

A table may carry extra columns.  Names compare without regard to case.
Each required column lists the Spark types it may arrive as: measures read
as double also accept decimals, timestamps accept either time-zone form, and
codes must be strings.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

STRING = ("string",)
LONG = ("bigint",)
DOUBLE = ("double", "decimal")
DATE = ("date",)
TIMESTAMP = ("timestamp", "timestamp_ntz")
BOOLEAN = ("boolean",)

REQUIRED: dict[str, dict[str, tuple[str, ...]]] = {
    "monthly_sales": {
        "sid_country": STRING, "sid_sku": STRING, "sid_ean": STRING, "sid_site": STRING,
        "sid_activity_department": LONG, "id_month_sld": LONG, "id_flg_mrg": LONG,
        "f_sal_amt": DOUBLE, "f_sal_amt_wo_tax": DOUBLE, "f_pur_sup_clc": DOUBLE,
        "f_pur_net_dis_rbt": DOUBLE, "f_rbt_4net_pos": DOUBLE, "f_rbt_4net_ngv": DOUBLE,
        "f_rbt_5net_mrg": DOUBLE, "f_qty_sld": DOUBLE,
    },
    "products": {
        "sid_sku": STRING, "id_sku": STRING, "sid_country": STRING, "sid_nom_cty": LONG,
        "to_keep": BOOLEAN, "ds_supplier_brand": STRING, "id_supplier_holding": LONG,
        "ds_supplier_holding": STRING, "id_code_ean": STRING, "id_key_ean": STRING,
        "ds_ean": STRING,
    },
    "lu_sku": {"sid_sku": STRING, "id_sku": STRING},
    "suppliers": {
        "sid_activity_department": LONG, "id_activity_department": LONG,
        "ds_activity_department": STRING,
    },
    "exchange_rates": {"id_month": STRING, "id_currency": STRING, "f_exchange_rat_eur": DOUBLE},
    "nom_sku_all": {
        "country": STRING, "sid_country": STRING, "sid_nom_cty": LONG,
        **{f"id_nom_lv{i}_cty": LONG for i in range(1, 5)},
        **{f"ds_nom_lv{i}_cty": STRING for i in range(1, 5)},
        **{f"id_nom_lv{i}_intl": STRING for i in range(1, 7)},
        **{f"ds_nom_lv{i}_intl": STRING for i in range(1, 7)},
    },
    "d_product_nomenclature_flat": {
        "country": STRING, "prd_sku_unique_code": STRING,
        **{f"nomenclature_lvl{i}_{p}": STRING for i in range(1, 7) for p in ("code", "sde")},
        "nomenclature_current_flg": BOOLEAN,
    },
    "f_basket_detail": {
        "country": STRING, "basket_unique_code": STRING, "prd_item_unique_code": STRING,
        "prd_sku_unique_code": STRING, "site_code": STRING,
        "final_amt_w_disc_wo_tax": DOUBLE, "final_amt_w_disc_w_tax": DOUBLE,
        "nbr_products": DOUBLE, "discount_amt": DOUBLE, "basket_sales_date": DATE,
        "partition_time": TIMESTAMP,
    },
    "f_basket_header": {
        "country": STRING, "basket_unique_code": STRING, "person_unique_code": STRING,
        "basket_sales_date": DATE, "basket_sales_dth": TIMESTAMP, "partition_time": TIMESTAMP,
    },
    "d_basket_status": {
        "country": STRING, "basket_unique_code": STRING, "basket_status_code": STRING,
        "basket_status_sde": STRING,
    },
    "d_customer_segmentation": {
        "person_unique_code": STRING, "cust_segmentation_type_code": STRING,
        "cust_segmentation_type_sde": STRING, "cust_segmentation_code": STRING,
        "cust_segmentation_sde": STRING, "cust_segmentation_validity_start_date": DATE,
        "cust_segmentation_validity_end_date": DATE, "ctry_code": STRING,
    },
    "d_site_lifecycle": {
        "site_unique_code": STRING, "site_status_code": STRING, "site_status_sde": STRING,
        "site_status_start_date": TIMESTAMP, "site_status_end_date": TIMESTAMP,
        "site_status_current_flg": BOOLEAN, "is_deleted": BOOLEAN,
    },
}

DAY = ("date", "timestamp", "timestamp_ntz")
ANY: tuple[str, ...] = ()


def _versioned(name: str, *values: str) -> dict[str, tuple[str, ...]]:
    """Columns of a site dimension whose versions have a current flag, an end and a deleted flag."""
    return {"site_unique_code": STRING, **{v: STRING for v in values},
            f"{name}_current_flg": BOOLEAN, f"{name}_end_date": DAY, "is_deleted": BOOLEAN}


# The site tables and store size classes that a run gets as DataFrames.
SITE_COLUMNS: dict[str, dict[str, tuple[str, ...]]] = {
    "sites": {"site_unique_code": STRING, "site_code": STRING, "ctry_code": STRING, "site_del_flg": BOOLEAN},
    "lifecycle": REQUIRED["d_site_lifecycle"],
    "site_type": _versioned("site_type", "site_type_code", "site_type_sde"),
    "description": _versioned("site_sde", "site_sde"),
    "format_link": _versioned("site_format", "site_format_unique_code"),
    "formats": {"site_format_unique_code": STRING, "site_format_code": STRING, "site_format_sde": STRING},
    "affiliation": _versioned("affiliation_type", "affiliation_type_code"),
    "surface": {"site_unique_code": STRING, "surface_code": STRING, "surface_value": DOUBLE, "is_deleted": BOOLEAN},
    "address": {"site_unique_code": STRING, "site_address_zip_code": STRING, "site_address_city": STRING,
                "site_geo_coordinate_x_value": ANY, "site_geo_coordinate_y_value": ANY,
                "coordinate_type_code": STRING, "site_address_current_flg": BOOLEAN},
}
SIZE_COLUMNS = {"country": STRING, "id_offer_format_box_size": ANY, "id_site": ANY, "id_box_size_grp": ANY, "id_offer_class_lvl": ANY}

INPUT_TABLES: tuple[str, ...] = tuple(REQUIRED)


Violation = tuple[str, str, str, str | None, str]


def type_matches(found: str, accepted: tuple[str, ...]) -> bool:
    """A Spark simple type string such as ``decimal(18,2)`` is one of the accepted kinds."""
    return not accepted or found.split("(", 1)[0] in accepted


def column_violations(table: str, df: DataFrame, required: dict[str, tuple[str, ...]]) -> list[Violation]:
    """Required columns that are missing or of another type: table, column,
    accepted types, found type and problem."""
    found = {f.name.lower(): f.dataType.simpleString() for f in df.schema.fields}
    return [(table, column, "|".join(accepted), found.get(column), "type" if column in found else "missing")
            for column, accepted in required.items()
            if column not in found or not type_matches(found[column], accepted)]


def violations(extract, tables: Iterable[str] = INPUT_TABLES) -> list[Violation]:
    """The column violations of an extract's tables."""
    return [v for table in tables for v in column_violations(table, extract(table), REQUIRED[table])]
