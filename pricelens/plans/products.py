"""Queries that bring the price history, the catalogue and the feeds together per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens import profiles
from pricelens.functions.text import cut_then_trim, is_valid_barcode
from pricelens.operators import aggregate, api_feed, archive, barcodes, catalogue, offers
from pricelens.operators.observations import OBSERVATION_COLUMNS, build_observations, service_observations
from pricelens.plans import jobs, params
from pricelens.plans.warehouse import Warehouse
from pricelens.session import checkpoint_dir
from pricelens.sources.api_json import read_api_objects
from pricelens.sources.tables import Tables


def build_product_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a barcode scanner shows, written as the ``product_cards`` table in barcode order."""
    t = Tables(spark, tables_dir)
    cards = offers.product_cards(t.store_prices, t.master_products, params.as_of(spark))
    return Warehouse.for_job(spark, tables_dir, names=()).write_version(cards.repartitionByRange("barcode"), "product_cards")


def cheaper_equivalents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cheapest product of another brand for every product priced today."""
    t = Tables(spark, tables_dir)
    return offers.cheaper_equivalents(t.store_prices, t.master_products, params.as_of(spark))


def category_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily grocery inflation per category and overall."""
    t = Tables(spark, tables_dir)
    start = params.date_param(spark, "history_start", params.HISTORY_START)
    return offers.category_price_index(t.store_prices, t.master_products, start, params.as_of(spark))


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Today's prices of a product in a chain, as its price lists, the archive and the JSON feed give them."""
    t, as_of = Tables(spark, tables_dir), params.as_of(spark)
    observations = service_observations(t.price_files, t.price_lines, as_of, zero_sale_as_null=params.zero_sale_as_null(spark))
    objects = read_api_objects(t.api_batches).where(F.col("error").isNull())
    return offers.reconcile_sources(
        aggregate.service_price_rows(observations, as_of),
        archive.city_prices(t.archive_products, t.archive_shops, t.archive_prices, as_of),
        api_feed.feed_prices(objects, as_of),
    )


def repair_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every barcode spelling of the feeds and tables with the valid code that it stands for."""
    t = Tables(spark, tables_dir)
    return barcodes.repair_barcodes(build_observations(t.price_files, t.price_lines), t.archive_products, t.master_products, t.store_prices)


def recover_missing_barcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that lack a barcode, with the one recovered; the ``observations`` table is written with them included."""
    t, wh = Tables(spark, tables_dir), Warehouse.for_job(spark, tables_dir, names=())
    lines = wh.stage(barcodes.article_lines(t.price_files, t.price_lines), "article_lines")
    recovered = wh.stage(barcodes.recover_missing_barcodes(lines), "recovered_lines")
    usable = lines.where(is_valid_barcode("barcode")).select(*OBSERVATION_COLUMNS)
    wh.write_observations(usable.unionByName(recovered.where("barcode is not null").select(*OBSERVATION_COLUMNS)))
    return recovered.select("file_id", "line_no", "chain", "barcode", "matched_by")


def consolidate_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per product of all sources, by agreement between chains, merged into the catalogue.

    As in every catalogue merge, the chosen name, brand and category replace the
    stored ones, cut to the catalogue's column widths; pack size, unit and image stay.
    """
    checkpoint_dir(spark)
    t, wh = Tables(spark, tables_dir), Warehouse.for_job(spark, tables_dir, names=("master_products",))
    objects = read_api_objects(t.api_batches).where(F.col("error").isNull())
    described = catalogue.descriptions(build_observations(t.price_files, t.price_lines), t.archive_products, objects)
    records = wh.stage(catalogue.consolidate(described), "catalogue_records")
    widths = {"name": profiles.NAME_MAX, "brand": profiles.BRAND_MAX, "category": profiles.CATEGORY_MAX}
    jobs.upsert_catalogue(wh, records.select("barcode", *[cut_then_trim(c, w).alias(c) for c, w in widths.items()]), jobs._run_time(None))
    return records
