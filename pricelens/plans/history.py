"""Queries over the catalogue (``master_products``) and price history (``store_prices``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.operators import analytics, history, market, views
from pricelens.plans import params
from pricelens.sources.tables import Tables


def cheapest_today(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.cheapest_today(Tables(spark, tables_dir).store_prices, params.as_of(spark))


def today_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.today_prices(t.store_prices, t.master_products, params.as_of(spark))


def chains_done(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.chains_done(Tables(spark, tables_dir).store_prices, params.as_of(spark))


def pending_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.pending_chains(Tables(spark, tables_dir).store_prices, params.as_of(spark))


def coverage_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.coverage_status(Tables(spark, tables_dir).store_prices, params.as_of(spark))


def scanned_barcodes(master_products: DataFrame) -> DataFrame:
    """Stand-in scan list: the shared in-store code plus catalogue barcodes with the configured ending."""
    spark = master_products.sparkSession
    explicit = spark.createDataFrame([(b,) for b in params.SCANNED_BARCODES], "barcode string")
    suffixed = master_products.where(F.col("barcode").endswith(params.SCANNED_SUFFIX)).select("barcode")
    return explicit.unionByName(suffixed)


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.price_history(
        t.store_prices,
        scanned_barcodes(t.master_products),
        params.date_param(spark, "history_start", params.HISTORY_START),
        params.as_of(spark),
    )


def store_day_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.store_day_prices(
        Tables(spark, tables_dir).store_prices,
        params.get(spark, "store", params.STORE),
        params.date_param(spark, "store_date", params.STORE_DATE),
    )


def products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.products_by_category(
        Tables(spark, tables_dir).master_products, params.get(spark, "category", params.CATEGORY)
    )


def search_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.search_products(
        Tables(spark, tables_dir).master_products, params.get(spark, "search_query", params.SEARCH_QUERY)
    )


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return views.recent_runs(Tables(spark, tables_dir).run_log)


def check_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return views.check_constraints(t.master_products, t.store_prices)


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.price_change_events(Tables(spark, tables_dir).store_prices)


def sale_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.sale_periods(Tables(spark, tables_dir).store_prices)


def unit_price_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest offers per kg, litre or piece in each category today."""
    t = Tables(spark, tables_dir)
    top = int(params.get(spark, "unit_price_top", str(params.UNIT_PRICE_TOP)))
    return analytics.unit_price_ranking(t.store_prices, t.master_products, params.as_of(spark), top)


def promotion_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the range on sale and mean discount per store and day of the price history."""
    return analytics.promotion_depth(Tables(spark, tables_dir).store_prices)


def cheapest_store_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each store is the cheapest for products several stores price today."""
    return analytics.cheapest_store_share(Tables(spark, tables_dir).store_prices, params.as_of(spark))


def price_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How steady each product's price is in each store over the stored days."""
    return history.price_volatility(Tables(spark, tables_dir).store_prices)


def price_leadership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which chains change prices first, and which follow them within three days."""
    return market.price_leadership(Tables(spark, tables_dir).store_prices, profiles.EXPECTED_CHAINS)


def forecast_promotions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each product is to be on sale in each store on the run date, by the days before it."""
    return market.forecast_promotions(Tables(spark, tables_dir).store_prices, params.as_of(spark))
