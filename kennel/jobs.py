"""Runnable jobs: each takes a session and the folder of landed tables.

A job returns its result as a DataFrame. Jobs that report on the warehouse
share one ``Refresh`` per session and source folder, so the landing tables,
staging, dimensions and fact are written once and then read back by every
report instead of being rebuilt.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from kennel.plans import analytics as A
from kennel.plans import approx as AP
from kennel.plans import catalog
from kennel.plans import exports
from kennel.plans import graph as G
from kennel.plans import ml as ML
from kennel.plans import conform as C
from kennel.plans import histories as H
from kennel.plans import incremental as I
from kennel.plans import names
from kennel.plans import quality as Q
from kennel.plans import recommend
from kennel.plans import reports as R
from kennel.plans.incremental_warehouse import IncrementalWarehouse
from kennel.plans.refresh import Refresh, landed_state, register_views
from kennel.session import output_root
from kennel.sources.landing import read_feed_text, read_feed_typed, table_path
from kennel.sources.tables import continued_folder
from kennel.streaming import feeds as ST
from kennel.streaming.feeds import StreamPaths

_REFRESHES: dict[tuple[str, str, str], Refresh] = {}


def _refresh_key(spark: SparkSession, source_dir: str) -> tuple[str, str, str]:
    return (spark.sparkContext.applicationId, source_dir.rstrip("/"), spark.conf.get("spark.kennel.outputRoot", ""))


def refresh_for(spark: SparkSession, source_dir: str) -> Refresh:
    """The refresh of source_dir's current files that this session reads from.

    Finished tables that an earlier session published are reused; a new refresh
    starts when landed files have been added or replaced.
    """
    key = _refresh_key(spark, source_dir)
    if key not in _REFRESHES or _REFRESHES[key].sources != landed_state(spark, source_dir):
        _REFRESHES[key] = Refresh(spark, source_dir, reuse=True)
    return _REFRESHES[key]


def new_refresh(spark: SparkSession, source_dir: str) -> Refresh:
    """A refresh that builds every table anew, used by the session's later jobs too."""
    refresh = _REFRESHES[_refresh_key(spark, source_dir)] = Refresh(spark, source_dir)
    return refresh


def _wh(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return refresh_for(spark, source_dir).warehouse()


def _typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed typed feed as given (no validation)."""
    return read_feed_typed(spark, source_dir)


def _text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed text feed as given."""
    return read_feed_text(spark, source_dir)


# ---------------------------------------------------------------- landing and staging


def ingest_typed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the typed feed (required columns non-NULL) and write its landing table."""
    return refresh_for(spark, source_dir).feed_typed()


def ingest_text_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the text landing table; values stay exactly as landed."""
    return refresh_for(spark, source_dir).feed_text()


def required_column_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count per typed feed column, flagged required or optional."""
    return C.required_column_null_counts(_typed(spark, source_dir))


def conform_text_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text feed rows strictly converted to staging form; failures go to the quarantine table."""
    refresh = refresh_for(spark, source_dir)
    refresh.text_rejected()
    return C.conform_text_feed(refresh.feed_text())


def text_conversion_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing text cells per file, column and raw value."""
    return C.text_conversion_errors(_text(spark, source_dir))


def stage_conformed_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staging snapshot: typed rows plus converted text rows."""
    return refresh_for(spark, source_dir).staging()


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of landing, quarantine, staging and fact, checked against each other."""
    return refresh_for(spark, source_dir).load_audit()


def manifest_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed files in the manifest against the rows loaded from each."""
    return refresh_for(spark, source_dir).manifest_reconciliation()


# ---------------------------------------------------------------- warehouse


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension: one row per supplier name, surviving contact attributes, dense key."""
    return _wh(spark, source_dir)["dim_suppliers"]


def dim_stores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store dimension: one row per store name; same-named stores in different cities merge."""
    return _wh(spark, source_dir)["dim_stores"]


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension keyed by e-mail, with names, age, country and postal code."""
    return _wh(spark, source_dir)["dim_customers"]


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seller dimension keyed by e-mail, each seller attached to one store."""
    return _wh(spark, source_dir)["dim_sellers"]


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension keyed by name, with one category, brand, price and supplier."""
    return _wh(spark, source_dir)["dim_products"]


def dim_pets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pet dimension: one row per pet name per owning customer."""
    return _wh(spark, source_dir)["dim_pets"]


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: every staging row with surrogate keys, numbered in sale order."""
    return _wh(spark, source_dir)["fact_sales"]


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the six dimensions and the fact; returns their row counts."""
    return new_refresh(spark, source_dir).build_warehouse()


def warehouse_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fourteen warehouse and report tables with column and row counts."""
    return refresh_for(spark, source_dir).warehouse_catalog()


# ---------------------------------------------------------------- report sections


def _rated_products(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Staging and its per-product sums, with categories from the product dimension."""
    t = _wh(spark, source_dir)
    return t["staging"], R.product_stats(R.product_sums(t["staging"]), t["dim_products"])


def product_top10_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the most units sold, with category and revenue."""
    t = _wh(spark, source_dir)
    return R.product_top10_units(t["fact_sales"], t["dim_products"])


def product_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue per product category of the product dimension."""
    t = _wh(spark, source_dir)
    return R.product_category_revenue(t["fact_sales"], t["dim_products"])


def product_rating_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean rating and summed reviews per product name over its sale rows."""
    return R.product_rating_reviews(*_rated_products(spark, source_dir))


def customer_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sale lines and exact average check per customer."""
    t = _wh(spark, source_dir)
    return R.customer_avg_check(t["fact_sales"], t["dim_customers"])


def customer_top10_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    t = _wh(spark, source_dir)
    return R.customer_top10_spend(t["fact_sales"], t["dim_customers"])


def customer_country_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country and their fraction of all customers."""
    return R.customer_country_share(_wh(spark, source_dir)["dim_customers"])


def time_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sale lines and average sale value per calendar month."""
    return R.time_monthly_trend(_wh(spark, source_dir)["fact_sales"])


def time_yearly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sale lines and average sale value per calendar year."""
    return R.time_yearly_trend(_wh(spark, source_dir)["fact_sales"])


def time_first_last_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of the first against the last calendar year with sales."""
    return R.time_first_last_year(_wh(spark, source_dir)["fact_sales"])


def store_avg_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sale lines and exact average check per store."""
    t = _wh(spark, source_dir)
    return R.store_avg_check(t["fact_sales"], t["dim_stores"])


def store_top5_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five stores with the highest revenue."""
    t = _wh(spark, source_dir)
    return R.store_top5_revenue(t["fact_sales"], t["dim_stores"])


def store_geo_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, sale lines and average check per store city and country."""
    t = _wh(spark, source_dir)
    return R.store_geo_sales(t["fact_sales"], t["dim_stores"])


def supplier_top5_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five suppliers with the highest revenue, by each product's surviving supplier."""
    t = _wh(spark, source_dir)
    return R.supplier_top5_revenue(t["fact_sales"], t["dim_products"], t["dim_suppliers"])


def supplier_catalog_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average catalogue price of each supplier's products."""
    t = _wh(spark, source_dir)
    return R.supplier_catalog_price(t["dim_products"], t["dim_suppliers"])


def supplier_country_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per supplier country and its percentage of all revenue."""
    t = _wh(spark, source_dir)
    return R.supplier_country_mix(t["fact_sales"], t["dim_products"], t["dim_suppliers"])


def quality_rating_extremes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product whose mean rating equals the highest or lowest mean."""
    return R.quality_rating_extremes(*_rated_products(spark, source_dir))


def quality_rating_volume_corr(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlation across products of mean rating and units sold; one row."""
    return R.quality_rating_volume_corr(*_rated_products(spark, source_dir))


def quality_top10_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten products with the most reviews summed over sale rows."""
    return R.quality_top10_reviews(*_rated_products(spark, source_dir))


def quality_quadrants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each product's rating-versus-volume quadrant against the means over products."""
    return R.quality_quadrants(*_rated_products(spark, source_dir))


# ---------------------------------------------------------------- marts and the whole batch


def _mart(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return refresh_for(spark, source_dir).marts()[name]


def rpt_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product mart: top products, revenue by category, ratings and reviews."""
    return _mart(spark, source_dir, "rpt_sales_by_product")


def rpt_sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer mart: top customers, spread by country, average checks."""
    return _mart(spark, source_dir, "rpt_sales_by_customer")


def rpt_sales_by_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time mart: monthly and yearly trends, first-versus-last year."""
    return _mart(spark, source_dir, "rpt_sales_by_time")


def rpt_sales_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store mart: top stores, sales by city and country, average checks."""
    return _mart(spark, source_dir, "rpt_sales_by_store")


def rpt_sales_by_supplier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier mart: top suppliers, catalogue prices, revenue by supplier country."""
    return _mart(spark, source_dir, "rpt_sales_by_supplier")


def rpt_product_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality mart: rating extremes, correlation, review leaders, quadrants."""
    return _mart(spark, source_dir, "rpt_product_quality")


def publish_report_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all six marts; rows per mart and section."""
    return refresh_for(spark, source_dir).publish_report_marts()


def full_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch from landing to audit, always run afresh; returns the audit.

    The new refresh replaces the session's earlier one, so later report jobs
    read the tables this run wrote.
    """
    return new_refresh(spark, source_dir).run()


def warehouse_views(spark: SparkSession, source_dir: str) -> list[str]:
    """Register the warehouse and report tables as views; returns the names spark.sql can use."""
    return register_views(refresh_for(spark, source_dir))


def warehouse_sales_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with its names, from the last finished refresh; also readable as dwh.sales."""
    catalog.open_by_name(Refresh.last_finished(spark, source_dir))
    return spark.table("dwh.sales")


def sales_summary_from_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The leader of each report mart of the last finished refresh, read by name."""
    catalog.open_by_name(Refresh.last_finished(spark, source_dir))
    return catalog.sales_summary(spark)


# ---------------------------------------------------------------- data quality


def natural_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural keys whose staging rows disagree on an attribute the dimension keeps once."""
    return Q.natural_key_conflicts(refresh_for(spark, source_dir).staging())


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical landed rows within each landing table."""
    return Q.exact_duplicate_rows(_typed(spark, source_dir), _text(spark, source_dir))


def resent_file_detection(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files delivered again under another name with exactly the same rows."""
    return Q.resent_file_detection(_typed(spark, source_dir), _text(spark, source_dir))


def resend_corrected_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build warehouse and marts without files delivered twice, beside the published ones; both revenues by month."""
    refresh = refresh_for(spark, source_dir)
    corrected = Refresh.last_finished(spark, source_dir, f"{refresh.root}/without_resent_files", refresh.resent_files())
    return Q.monthly_correction(refresh.staging(), corrected.staging())


def late_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sale month, rows and revenue that arrived more than 30 days late."""
    return Q.late_sales_by_month(refresh_for(spark, source_dir).staging())


def feed_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, distinct and longest values of every feed column in both feeds."""
    return Q.feed_column_profile(_typed(spark, source_dir), _text(spark, source_dir))


def email_case_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer e-mails equal up to case and surrounding white space."""
    return Q.email_case_collisions(refresh_for(spark, source_dir).staging())


def referential_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan foreign keys and non-dense surrogate keys of the warehouse."""
    return Q.referential_integrity_check(_wh(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue of staging, fact and revenue-splitting sections, against the fact."""
    t = _wh(spark, source_dir)
    fact = t["fact_sales"]
    sections = {
        "product_category_revenue": (R.product_category_revenue(fact, t["dim_products"]), "revenue"),
        "customer_avg_check": (R.customer_avg_check(fact, t["dim_customers"]), "total_revenue"),
        "time_monthly_trend": (R.time_monthly_trend(fact), "revenue"),
        "time_yearly_trend": (R.time_yearly_trend(fact), "revenue"),
        "store_geo_sales": (R.store_geo_sales(fact, t["dim_stores"]), "revenue"),
        "store_avg_check": (R.store_avg_check(fact, t["dim_stores"]), "revenue"),
        "supplier_country_mix": (R.supplier_country_mix(fact, t["dim_products"], t["dim_suppliers"]), "revenue"),
    }
    return Q.revenue_reconciliation(t["staging"], fact, sections)


# ---------------------------------------------------------------- analytics


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    t = _wh(spark, source_dir)
    return A.customer_rfm(t["fact_sales"], t["dim_customers"])


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and their activity in later months."""
    return A.customer_cohort_retention(_wh(spark, source_dir)["fact_sales"])


def store_monthly_revenue_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stores ranked by revenue within each calendar month."""
    t = _wh(spark, source_dir)
    return A.store_monthly_revenue_rank(t["fact_sales"], t["dim_stores"])


def store_yoy_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly store revenue against the store's previous calendar year."""
    t = _wh(spark, source_dir)
    return A.store_yoy_growth(t["fact_sales"], t["dim_stores"])


def category_country_year_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by category, customer country and year with subtotals and a grand total."""
    t = _wh(spark, source_dir)
    return A.category_country_year_rollup(t["fact_sales"], t["dim_products"], t["dim_customers"])


def pet_type_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per pet type and product category, and the pet type's share."""
    return A.pet_type_category_mix(refresh_for(spark, source_dir).staging())


def seller_top3_per_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three sellers with the highest revenue in each store."""
    t = _wh(spark, source_dir)
    return A.seller_top3_per_store(t["fact_sales"], t["dim_sellers"], t["dim_stores"])


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct price of each product with its first and last sale date."""
    return A.product_price_history(refresh_for(spark, source_dir).staging())


def customer_repeat_rate_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of buying customers per country who bought on two or more days."""
    t = _wh(spark, source_dir)
    return A.customer_repeat_rate_by_country(t["fact_sales"], t["dim_customers"])


def rolling_28_day_store_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily and trailing 28-day revenue per store."""
    t = _wh(spark, source_dir)
    return A.rolling_28_day_store_revenue(t["fact_sales"], t["dim_stores"])


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product pairs bought together by one customer on one day, in at least three baskets."""
    t = _wh(spark, source_dir)
    return A.basket_pairs(t["fact_sales"], t["dim_products"])


def supplier_category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier revenue by product category and each category's share."""
    t = _wh(spark, source_dir)
    return A.supplier_category_share(t["fact_sales"], t["dim_products"], t["dim_suppliers"])


def product_return_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lines, returned units and return rate per product."""
    return A.product_return_rate(refresh_for(spark, source_dir).staging())


def monthly_revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of each sale month as known after each load month."""
    return A.monthly_revenue_restatement(refresh_for(spark, source_dir).staging())


# ---------------------------------------------------------------- histories, recommendations and names


def customer_product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten products for every customer, from what customers with the same purchases bought."""
    t = _wh(spark, source_dir)
    return recommend.customer_product_recommendations(t["fact_sales"], t["dim_customers"], t["dim_products"])


def sales_with_last_known_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the price its product had when it was last sold before."""
    return H.sales_with_last_known_price(refresh_for(spark, source_dir).staging())


def returns_matched_to_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned units by the day they were bought, first in, first out."""
    t = _wh(spark, source_dir)
    return H.returns_matched_to_purchases(t["fact_sales"], t["dim_customers"], t["dim_products"])


def store_revenue_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a store's revenue moved to a lasting new level."""
    t = _wh(spark, source_dir)
    return H.store_revenue_breaks(t["fact_sales"], t["dim_stores"])


def purchase_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders in which customers move through product categories."""
    t = _wh(spark, source_dir)
    return H.purchase_sequences(t["fact_sales"], t["dim_products"])


def misspelt_name_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier and store names that are probably one name spelt differently."""
    return names.misspelt_name_pairs(refresh_for(spark, source_dir).staging())


# ---------------------------------------------------------------- incremental loads


def incremental_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed files in waves by load time, then the rest; one row per loaded file.

    The loader keeps its commit log under the output root, so running the job
    again, or after a stop, loads only files not yet committed.
    """
    refresh = refresh_for(spark, source_dir)
    typed, text = refresh.feed_typed(), refresh.feed_text()
    loader = I.IncrementalLoader(spark, continued_folder(spark, f"{refresh.root}/file_loads", refresh.sources))
    for cutoff in I.load_cutoffs(typed, text, 3):
        loader.run(typed, text, loaded_before=cutoff)
    loader.run(typed, text)
    return loader.file_report()


def incremental_warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bring dimensions, fact and marts up to date from files not loaded yet; one row per load day.

    A first run loads the earlier half of the landed files, then the rest; later ones load
    what has arrived since, whether or not the last one finished.
    """
    refresh = refresh_for(spark, source_dir)
    typed, text = refresh.feed_typed(), refresh.feed_text()
    warehouse = IncrementalWarehouse(spark, continued_folder(spark, f"{refresh.root}/incremental_warehouse", refresh.sources))
    if not warehouse.state["batch"]:
        for cutoff in I.load_cutoffs(typed, text, 2):
            warehouse.load(typed, text, loaded_before=cutoff)
    warehouse.load(typed, text)
    warehouse.marts()
    return warehouse.load_report()


def customer_key_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stable customer keys: new e-mails are merged into the stored key table."""
    refresh = refresh_for(spark, source_dir)
    tables = I.CustomerTables(spark, continued_folder(spark, f"{refresh.root}/customer_keys", refresh.sources))
    return tables.merge_keys(refresh.staging())


def customer_history_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned history of customer attributes: new load days are merged into the stored table."""
    refresh = refresh_for(spark, source_dir)
    tables = I.CustomerTables(spark, continued_folder(spark, f"{refresh.root}/customer_history", refresh.sources))
    return tables.merge_history(refresh.staging())


# ---------------------------------------------------------------- deliveries


def _delivery(spark: SparkSession, source_dir: str, name: str) -> str:
    """A new folder for one delivery, apart from the warehouse."""
    return f"{output_root(spark, source_dir)}/deliveries/{name}/{uuid.uuid4().hex}"


def _export_secret(spark: SparkSession, source_dir: str) -> str:
    """The setting spark.kennel.export.secret, or else one drawn at the first export and kept beside the warehouse."""
    given = spark.conf.get("spark.kennel.export.secret", None)
    if given:
        return given
    path = f"{output_root(spark, source_dir)}/export_secret"
    spark.createDataFrame([(secrets.token_hex(32),)], "value string").write.mode("ignore").text(path)
    return spark.read.text(path).agg({"value": "min"}).first()[0]


def pseudonymised_sales_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale for outside analysts, with tokens for customers and no rare country and age."""
    t = _wh(spark, source_dir)
    return exports.export_pseudonymised_sales(
        t["fact_sales"], t["dim_customers"], t["dim_products"], t["dim_stores"],
        _export_secret(spark, source_dir), _delivery(spark, source_dir, "pseudonymised_sales"),
    )


def supplier_sales_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """CSV files of every supplier's own sales; returns the manifest of the delivery."""
    t = _wh(spark, source_dir)
    return exports.write_supplier_files(
        t["fact_sales"], t["dim_products"], t["dim_suppliers"], t["dim_stores"], _delivery(spark, source_dir, "supplier_sales")
    )


def revenue_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue change of each category, split into units sold, prices and range."""
    t = _wh(spark, source_dir)
    return A.revenue_change_drivers(t["fact_sales"], t["dim_products"])


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, source_dir: str, name: str) -> StreamPaths:
    """The landed files as stream sources, and the folder in which this stream goes on after a restart."""
    root = f"{output_root(spark, source_dir)}/streams/{name}"
    return StreamPaths(
        typed_path=table_path(source_dir, "feed_typed"),
        text_path=table_path(source_dir, "feed_text"),
        out_root=continued_folder(spark, root, landed_state(spark, source_dir)),
    )


def stream_ingest_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both landing tables streamed into staging, exactly once across restarts."""
    return ST.ingest_to_staging(spark, _stream(spark, source_dir, "staging"))


def stream_monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend maintained by a streaming aggregation."""
    return ST.monthly_trend(spark, _stream(spark, source_dir, "monthly_trend"))


def stream_store_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily store revenue from rows loaded within seven days after the sale day."""
    return ST.store_daily_revenue(spark, _stream(spark, source_dir, "store_daily_revenue"))


def stream_late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows too late for the daily store stream."""
    return ST.late_rows(spark, _stream(spark, source_dir, "late_rows"))


def stream_dedup_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct converted rows from the streams, earliest copy kept."""
    return ST.dedup_rows(spark, _stream(spark, source_dir, "dedup_rows"))


# ---------------------------------------------------------------- estimates, graphs, learning


def approx_distinct_customers_by_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers per store (HyperLogLog++ sketch)."""
    return AP.approx_distinct_customers_by_store(refresh_for(spark, source_dir).staging())


def approx_sale_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile sale amount per store."""
    return AP.approx_sale_value_quantiles(refresh_for(spark, source_dir).staging())


def approx_heavy_hitter_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products with at least 1% of all units sold."""
    return AP.approx_heavy_hitter_products(refresh_for(spark, source_dir).staging())


def customer_identity_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """E-mails of one person, linked by folded e-mail or name and postal code, transitively."""
    return G.customer_identity_resolution(refresh_for(spark, source_dir).staging())


def product_copurchase_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random-walk centrality of products in the weighted co-purchase graph."""
    t = _wh(spark, source_dir)
    return G.copurchase_rank(A.product_pairs(t["fact_sales"]), t["dim_products"])


def rating_regression_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rating model trained on sales before 2024 and judged on later sales."""
    refresh = refresh_for(spark, source_dir)
    root = f"{refresh.store.root}/models/{refresh.run_id}"
    return ML.rating_regression_model(refresh.staging(), f"{root}/rating_model", f"{root}/rating_predictions")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """k-means behavioural segments of buying customers."""
    t = _wh(spark, source_dir)
    return ML.customer_segments(t["fact_sales"], t["dim_customers"], t["dim_products"])


def customer_repurchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each customer buys again within 90 days, judged on the latest 90 days."""
    t = _wh(spark, source_dir)
    return ML.customer_repurchase_model(t["fact_sales"], t["dim_customers"], t["dim_products"])


def weekly_category_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next four weeks' revenue per category from a least-squares weekly trend."""
    t = _wh(spark, source_dir)
    return ML.weekly_category_forecast(t["fact_sales"], t["dim_products"])
