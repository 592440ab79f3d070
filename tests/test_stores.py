"""Store reference data on hand-built sites: current versions, open stores
and the store master's joins, exclusions and surfaces."""

from tillroll.operators import stores as S

LIFECYCLE = ("site_unique_code string, site_status_code string, site_status_sde string, "
             "site_status_start_date string, site_status_end_date string, "
             "site_status_current_flg boolean, is_deleted boolean")


def lifecycle(spark, rows):
    return spark.createDataFrame(rows, LIFECYCLE)


def test_current_rows_by_flag_deleted_and_end(spark):
    df = lifecycle(spark, [
        ("A", "OPE", "open", "1990-01-01", None, True, False),         # current
        ("B", "OPE", "open", "1990-01-01", None, None, None),          # NULL flags count
        ("C", "OPE", "open", "1990-01-01", None, False, False),        # not current
        ("D", "OPE", "open", "1990-01-01", None, True, True),          # deleted
        ("E", "OPE", "open", "1990-01-01", "2000-01-01", True, False),  # ends on as_of
        ("F", "OPE", "open", "1990-01-01", "2000-01-02", True, False),  # ends after as_of
    ])
    got = sorted(r["site_unique_code"] for r in S.current_site_status(df, "2000-01-01").collect())
    assert got == ["A", "B", "F"]


def test_open_since_ignores_flags(spark):
    df = lifecycle(spark, [
        ("A", "OPE", "open", "1990-01-01", "1996-12-31", True, False),  # closed before
        ("B", "OPE", "open", "1990-01-01", "1997-01-01", False, True),  # ends on since
        ("C", "CLO", "closed", "1990-01-01", None, True, False),        # not an open period
        ("D", "OPE", "open", "2030-01-01", None, None, None),           # future, never ends
        ("D", "OPE", "open", "1990-01-01", None, True, False),
    ])
    got = sorted(r[0] for r in S.open_since(df, "1997-01-01").collect())
    assert got == ["B", "D"]


def test_store_master_joins_and_exclusions(spark):
    def dim(rows, schema):
        return spark.createDataFrame(rows, schema)

    sites = dim([("ES_1_STORE", "1", "ES", False), ("ES_2_DRIVE", "2", "ES", None),
                 ("PT_3", "3", "PT", True)],
                "site_unique_code string, site_code string, ctry_code string, site_del_flg boolean")
    life = lifecycle(spark, [("ES_1_STORE", "OPE", "open", "1990-01-01", None, True, False),
                             ("ES_2_DRIVE", "OPE", "open", "1990-01-01", None, True, False),
                             ("PT_3", "OPE", "open", "1990-01-01", None, True, False)])
    versioned = ("site_unique_code string, {c} string, {f} boolean, is_deleted boolean, "
                 "{e} string")
    types = dim([("ES_1_STORE", "HYP", "hyper", True, False, None),
                 ("ES_1_STORE", "OLD", "old", False, False, None)],
                versioned.format(c="site_type_code string, site_type_sde", f="site_type_current_flg",
                                 e="site_type_end_date"))
    descr = dim([("ES_1_STORE", "Store one", True, False, None)],
                versioned.format(c="site_sde", f="site_sde_current_flg", e="site_sde_end_date"))
    link = dim([("ES_1_STORE", "F1", True, False, None), ("ES_2_DRIVE", "F2", True, False, None)],
               versioned.format(c="site_format_unique_code", f="site_format_current_flg",
                                e="site_format_end_date"))
    formats = dim([("F1", "HYP", "hyper"), ("F2", "EXP", "express")],
                  "site_format_unique_code string, site_format_code string, site_format_sde string")
    affil = dim([("ES_1_STORE", "INT", True, False, None), ("ES_2_DRIVE", "FRA", True, False, None)],
                versioned.format(c="affiliation_type_code", f="affiliation_type_current_flg",
                                 e="affiliation_type_end_date"))
    surface = dim([("ES_1_STORE", "SAL", 100.0, None), ("ES_1_STORE", "TOT", 150.0, False),
                   ("ES_1_STORE", "OLD", 90.0, True)],
                  "site_unique_code string, surface_code string, surface_value double, "
                  "is_deleted boolean")
    address = dim([("ES_1_STORE", "28001", "Madrid", 1.0, 2.0, "WGS84", True)],
                  "site_unique_code string, site_address_zip_code string, site_address_city string, "
                  "site_geo_coordinate_x_value double, site_geo_coordinate_y_value double, "
                  "coordinate_type_code string, site_address_current_flg boolean")
    tables = dict(sites=sites, lifecycle=life, site_type=types, description=descr,
                  format_link=link, formats=formats, affiliation=affil, surface=surface,
                  address=address)

    def run(**kw):
        df = S.store_master(**tables, since="1997-01-01", as_of="2000-01-01", **kw)
        assert tuple(df.columns) == S.STORE_MASTER_COLUMNS
        return sorted((r["site_unique_code"], r["site_type_key"], r["site_type_sde"],
                       r["site_format_code"], r["surface_code"]) for r in df.collect())

    # Deleted PT_3 is gone; surfaces attach when deleted is true or NULL.
    assert run() == [("ES_1_STORE", "STORE", "hyper", "HYP", "OLD"),
                     ("ES_1_STORE", "STORE", "hyper", "HYP", "SAL"),
                     ("ES_2_DRIVE", "DRIVE", None, "EXP", None)]
    assert run(live_surfaces=True) == [("ES_1_STORE", "STORE", "hyper", "HYP", "SAL"),
                                       ("ES_1_STORE", "STORE", "hyper", "HYP", "TOT"),
                                       ("ES_2_DRIVE", "DRIVE", None, "EXP", None)]
    # Excluding franchised stores and the EXP format drops ES_2_DRIVE.
    assert run(exclude_affiliations=["FRA"], exclude_formats=["RES", "EXP"]) == [
        ("ES_1_STORE", "STORE", "hyper", "HYP", "OLD"),
        ("ES_1_STORE", "STORE", "hyper", "HYP", "SAL")]
