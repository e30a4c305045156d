"""Named analysis queries over a folder of tables.

Each function takes a session and the folder holding the property tables
(``sold_records``, ``listing_records``, ``mortgage_rates`` as Parquet) and
returns a lazy DataFrame. The stage logic lives in ``homestat.plans.stages``
and the operators; these functions pick the stage and the columns a reader
of the result needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homestat import schema as S
from homestat.functions import round2
from homestat.operators import filters, metrics, outliers, quality, rates, reports, spatial
from homestat.plans import stages
from homestat.plans.market_run import run_market_analysis
from homestat.session import new_job_dir
from homestat.sources.stage import read_dataset, saved, write_dataset
from homestat.sources.tables import read_table

KEY = ["ListingKey", "extract_month"]


# --- loading and typing -------------------------------------------------------------

HISTORY_VIEW = [*KEY, *S.DATE_FIELDS, *S.TEXT_NUMERIC_FIELDS]


def load_sold_history(spark: SparkSession, root: str) -> DataFrame:
    """All closed-sale exports as one typed table, shown by key, dates and validated numbers.

    ``stages.sold_history`` is the full 80-column table.
    """
    return stages.sold_history(spark, root).select(*HISTORY_VIEW)


def load_listing_history(spark: SparkSession, root: str) -> DataFrame:
    """All new-listing exports as one typed table, shown by key, dates and validated numbers.

    ``stages.listing_history`` is the full 71-column table.
    """
    return stages.listing_history(spark, root).select(*HISTORY_VIEW)


def coerce_dates(spark: SparkSession, root: str) -> DataFrame:
    """The four contract dates of every sold record, parsed; unreadable text is NULL."""
    h = stages.sold_history(spark, root)
    return h.select(*KEY, *[c for c in S.DATE_FIELDS if c in h.columns])


def coerce_numerics(spark: SparkSession, root: str) -> DataFrame:
    """The five validated numbers of every sold record, parsed; unreadable text is NULL."""
    h = stages.sold_history(spark, root)
    return h.select(*KEY, *[c for c in S.TEXT_NUMERIC_FIELDS if c in h.columns])


def read_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """The weekly rate series as dated numeric observations."""
    return stages.rate_series(spark, root)


def residential_sales(spark: SparkSession, root: str, value: str = "Residential") -> DataFrame:
    """Sold records of exactly the given property type."""
    raw = read_table(spark, root, "sold_records")
    return filters.filter_property_type(raw, value).select(*KEY, "PropertyType")


def closed_in_month(spark: SparkSession, root: str, month: str = "2026-02") -> DataFrame:
    """Closed sales of one calendar month from the sold history."""
    return filters.closed_in_month(stages.sold_history(spark, root), month).select(*KEY, "CloseDate")


def listed_in_month(spark: SparkSession, root: str, month: str = "2026-04") -> DataFrame:
    """Listings of one calendar month, any status, from the listing history."""
    return filters.listed_in_month(stages.listing_history(spark, root), month) \
        .select(*KEY, "MlsStatus", "ListingContractDate")


def export_month_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct listing keys of each monthly export, for both histories."""
    def counts(name: str, dataset: str) -> DataFrame:
        return (read_table(spark, root, name).groupBy("extract_month")
                .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ListingKey").alias("distinct_keys"))
                .select(F.lit(dataset).alias("dataset"), "extract_month", "rows", "distinct_keys"))
    return counts("sold_records", "sold").unionByName(counts("listing_records", "listing"))


def repeated_export_records(spark: SparkSession, root: str) -> DataFrame:
    """Listing keys with more than one sold row: rows, months, and rows with an exact copy.

    Exact copies share a digest of all their columns, so only keys, months
    and digests are shuffled, in two aggregations that never hold a key's
    rows in one place.
    """
    raw = read_table(spark, root, "sold_records")
    digest = F.sha2(F.to_json(F.struct(*raw.columns)), 256).alias("digest")
    copies = raw.select(*KEY, digest).groupBy(*KEY, "digest").agg(F.count(F.lit(1)).alias("n"))
    per_key = copies.groupBy("ListingKey").agg(
        F.sum("n").alias("rows"),
        F.countDistinct("extract_month").alias("months"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(F.lit(0))).alias("identical_rows"))
    return per_key.where(F.col("rows") > 1).select(
        "ListingKey", F.col("rows").cast("long"), F.col("months").cast("long"),
        F.col("identical_rows").cast("long"))


# --- enrichment ------------------------------------------------------------------------

def monthly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Mean weekly 30-year fixed rate per calendar month."""
    return rates.monthly_rates(stages.rate_series(spark, root))


def enrich_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write residential sales with the mean rate of their close month, and how many lack a rate; return them."""
    out = new_job_dir(spark, "enriched-sales")
    enriched = saved(stages.enrich_sales(spark, root), f"{out}/enriched_sales")
    saved(rates.rate_coverage(enriched, "sales"), f"{out}/reports/rate_coverage")
    return enriched.select(*KEY, "CloseDate", "year_month", "rate_30yr_fixed")


def enrich_listings(spark: SparkSession, root: str) -> DataFrame:
    """Write residential listings with the mean rate of their listing month, and how many lack a rate; return them."""
    out = new_job_dir(spark, "enriched-listings")
    enriched = saved(stages.enrich_listings(spark, root), f"{out}/enriched_listings")
    saved(rates.rate_coverage(enriched, "listings"), f"{out}/reports/rate_coverage")
    return enriched.select(*KEY, "ListingContractDate", "year_month",
                                                      "rate_30yr_fixed")


def rate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Enriched sales and listings left without a rate."""
    return rates.rate_coverage(stages.enrich_sales(spark, root), "sales") \
        .unionByName(rates.rate_coverage(stages.enrich_listings(spark, root), "listings"))


def listings_by_county_month(spark: SparkSession, root: str) -> DataFrame:
    """New residential listings per county and listing month, beside the month's rate."""
    e = stages.enrich_listings(spark, root)
    return (e.where(F.col("CountyOrParish").isNotNull() & F.col("year_month").isNotNull())
            .groupBy("CountyOrParish", "year_month")
            .agg(F.count(F.lit(1)).alias("listings"), F.first("rate_30yr_fixed").alias("rate_30yr_fixed")))


# --- quality ---------------------------------------------------------------------------

def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """Every enriched sale with its eight quality flags and ``any_flag``."""
    f = quality.add_quality_flags(stages.enrich_sales(spark, root))
    return f.select(*KEY, *quality.QUALITY_FLAGS, "any_flag")


def invalid_numeric_flags(spark: SparkSession, root: str) -> DataFrame:
    """Enriched sales flagged for a non-positive price or area, or negative days, bedrooms or bathrooms."""
    return quality.flag_invalid_numerics(stages.enrich_sales(spark, root)).select(*KEY, *quality.NUMERIC_FLAGS)


def timeline_flags(spark: SparkSession, root: str) -> DataFrame:
    """Enriched sales flagged for listing, purchase-contract and close dates out of order."""
    return quality.flag_timeline(stages.enrich_sales(spark, root)).select(*KEY, *quality.TIMELINE_FLAGS)


def coordinate_flags(spark: SparkSession, root: str) -> DataFrame:
    """Enriched sales flagged for missing, zero, positive-longitude or out-of-state coordinates."""
    return quality.flag_coordinates(stages.enrich_sales(spark, root)).select(*KEY, *quality.COORDINATE_FLAGS)


def quality_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many enriched sales each quality flag catches."""
    f = quality.add_quality_flags(stages.enrich_sales(spark, root), with_any=False)
    return reports.flag_counts(f, quality.QUALITY_FLAGS)


def cleaning_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after cleaning, removed, and percent removed."""
    f = quality.add_quality_flags(stages.enrich_sales(spark, root), with_any=False)
    return reports.row_count_report(f, ~quality.any_true(quality.QUALITY_FLAGS))


CLEAN_COLUMNS = ["ListingKey", "extract_month", "PropertyType", "CountyOrParish", "ListingContractDate",
                 "PurchaseContractDate", "CloseDate", "ClosePrice", "OriginalListPrice", "LivingArea",
                 "DaysOnMarket", "BedroomsTotal", "BathroomsTotalInteger", "Latitude", "Longitude",
                 "year_month", "rate_30yr_fixed"]


def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write the sales that pass every quality check, with flag counts and rows removed; return the sales.

    The history is read once: both reports are counted while the sales are written.
    """
    out = new_job_dir(spark, "cleaned-sales")
    review = reports.FlagReview(quality.QUALITY_FLAGS)
    flagged = review.watch(quality.add_quality_flags(stages.enrich_sales(spark, root), with_any=False))
    cleaned = saved(quality.keep_clean(flagged), f"{out}/cleaned_sales")
    saved(review.flag_counts(cleaned), f"{out}/reports/quality_flag_counts")
    saved(review.row_count_report(cleaned), f"{out}/reports/cleaning_row_report")
    return cleaned.select(*CLEAN_COLUMNS)


ENGINEERED_VIEW = [*KEY, "CountyOrParish", "CloseDate", "ClosePrice", "OriginalListPrice", "LivingArea", "DaysOnMarket",
                   "Price_Ratio", "Price_Per_SqFt", "Year", "Month", "YrMo", "Listing_to_Contract_Days", "Contract_to_Close_Days"]


def engineer_sales(spark: SparkSession, root: str) -> DataFrame:
    """Write clean sales with their price ratios, calendar keys and durations, the input of all market analysis; return them."""
    out = new_job_dir(spark, "engineered-sales")
    return saved(stages.engineer_sales(spark, root), f"{out}/engineered_sales").select(*ENGINEERED_VIEW)


# --- engineered metrics ----------------------------------------------------------------

def county_market_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean price, price per square foot, sale-to-list ratio and days to contract per county."""
    return metrics.segment_summary(stages.engineer_sales(spark, root), "CountyOrParish")


def property_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """The same means per property type."""
    return metrics.segment_summary(stages.engineer_sales(spark, root), "PropertyType")


def sample_engineered_sales(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of engineered sales with their derived columns."""
    s = metrics.sample_rows(stages.engineer_sales(spark, root), KEY, n, seed)
    return s.select(*KEY, "ClosePrice", "OriginalListPrice", "Price_Ratio", "Price_Per_SqFt", "YrMo",
                    "Listing_to_Contract_Days", "Contract_to_Close_Days")


def sample_county_summaries(spark: SparkSession, root: str, n: int = 5, seed: int = 42) -> DataFrame:
    """A repeatable sample of the county summary."""
    return metrics.sample_rows(county_market_summary(spark, root), ["CountyOrParish"], n, seed)


def monthly_rate_price_panel(spark: SparkSession, root: str) -> DataFrame:
    """Clean-sale volume and price level per month beside the month's mean rate."""
    eng = stages.engineer_sales(spark, root)
    per_month = (eng.where(F.col("YrMo").isNotNull()).groupBy("YrMo")
                 .agg(F.count(F.lit(1)).alias("sales"), round2(F.avg("ClosePrice")).alias("ClosePrice"),
                      round2(F.avg("Price_Per_SqFt")).alias("Price_Per_SqFt")))
    monthly = rates.monthly_rates(stages.rate_series(spark, root)).withColumnRenamed("year_month", "YrMo")
    return per_month.join(F.broadcast(monthly), "YrMo", "left")


# --- outliers --------------------------------------------------------------------------

OUTLIER_VIEW = [*KEY, "ClosePrice", "LivingArea", "DaysOnMarket",
                "ClosePrice_Outlier_Flag", "LivingArea_Outlier_Flag", "DaysOnMarket_Outlier_Flag"]
OUTLIER_FLAGS = [outliers.outlier_flag_name(c) for c in outliers.OUTLIER_COLUMNS]


def iqr_fences(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Exact quartiles and fences of price, area and days on market."""
    return outliers.iqr_fences(stages.engineer_sales(spark, root), outliers.OUTLIER_COLUMNS, k)


def approx_iqr_fences(spark: SparkSession, root: str, k: float = 1.5) -> DataFrame:
    """Approximate quartiles and fences, for histories too large for exact quartiles."""
    return outliers.iqr_fences(stages.engineer_sales(spark, root), outliers.OUTLIER_COLUMNS, k, approx=True)


def column_medians(spark: SparkSession, root: str) -> DataFrame:
    """Exact medians of price, living area and days on market over the engineered sales."""
    return outliers.column_medians(stages.engineer_sales(spark, root))


def approx_column_medians(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians of price, living area and days on market, from a fixed-size sketch."""
    return outliers.column_medians(stages.engineer_sales(spark, root), approx=True)


def screen_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Write every engineered sale with its three outlier flags, the sales without any, and the reports on both; return the flagged sales."""
    out = new_job_dir(spark, "screened-sales")
    flagged = saved(stages.flagged_sales(stages.engineer_sales(spark, root)), f"{out}/flagged_sales")
    saved(stages.filtered_sales(flagged), f"{out}/filtered_sales")
    flags = [outliers.outlier_flag_name(c) for c in outliers.OUTLIER_COLUMNS]
    saved(reports.flag_counts(flagged, flags), f"{out}/reports/outlier_flag_counts")
    saved(reports.row_count_report(flagged, ~quality.any_true(flags)), f"{out}/reports/outlier_row_report")
    saved(outliers.median_shift_report(flagged), f"{out}/reports/median_shift_report")
    return flagged.select(*OUTLIER_VIEW)


def approx_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    """Outlier flags against approximate fences."""
    return stages.flagged_sales(stages.engineer_sales(spark, root), approx=True).select(*OUTLIER_VIEW)


def outlier_filtered_sales(spark: SparkSession, root: str) -> DataFrame:
    """Engineered sales with no outlier flag."""
    return stages.filtered_sales(stages.flagged_sales(stages.engineer_sales(spark, root))).select(*OUTLIER_VIEW)


def outlier_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Engineered sales flagged as outliers in each screened column."""
    return reports.flag_counts(stages.flagged_sales(stages.engineer_sales(spark, root)), OUTLIER_FLAGS)


def outlier_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after outlier removal, removed, and percent removed."""
    flagged = stages.flagged_sales(stages.engineer_sales(spark, root))
    return reports.row_count_report(flagged, ~quality.any_true(OUTLIER_FLAGS))


def median_shift_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact medians before and after outlier removal, with the percent change."""
    return outliers.median_shift_report(stages.flagged_sales(stages.engineer_sales(spark, root)))


def approx_median_shift_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate medians before and after approximate outlier removal, with the percent change."""
    flagged = stages.flagged_sales(stages.engineer_sales(spark, root), approx=True)
    return outliers.median_shift_report(flagged, approx=True, with_label=False)


def screened_county_summary(spark: SparkSession, root: str) -> DataFrame:
    """The county summary over the outlier-filtered sales."""
    flagged = stages.flagged_sales(stages.engineer_sales(spark, root))
    return metrics.segment_summary(stages.filtered_sales(flagged), "CountyOrParish")


# --- spatial ---------------------------------------------------------------------------

def coast_distance(spark: SparkSession, root: str) -> DataFrame:
    """Every sold record's distance in miles to the nearest coastal anchor."""
    h = read_table(spark, root, "sold_records").select(*KEY, "Latitude", "Longitude")
    return spatial.add_distance_to_coast(h)


def county_monthly_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per square foot of engineered sales per county and month."""
    return spatial.area_monthly_price(stages.engineer_sales(spark, root), "CountyOrParish")


def county_price_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Each county's previous observed month price level beside the current one, sorted."""
    panel = spatial.area_monthly_price(stages.engineer_sales(spark, root), "CountyOrParish")
    return spatial.sort_panel(spatial.price_momentum(panel, "CountyOrParish"), "CountyOrParish")


# Rows of an area and month panel (about 50 bytes each) that every task may hold.
BROADCAST_ROWS = 500_000


def county_momentum_join(spark: SparkSession, root: str) -> DataFrame:
    """Each engineered sale with its county's previous observed month price level.

    The county panel is stored and counted first: up to ``BROADCAST_ROWS`` rows
    it is sent to every task, so that a large county's sales stay where they are.
    """
    eng = stages.engineer_sales(spark, root)
    momentum = saved(spatial.price_momentum(spatial.area_monthly_price(eng, "CountyOrParish"), "CountyOrParish"),
                     f"{new_job_dir(spark, 'county-momentum')}/panel")
    return spatial.attach_momentum(eng, momentum, "CountyOrParish", broadcast=momentum.count() <= BROADCAST_ROWS) \
        .select(*KEY, "CountyOrParish", "YrMo", "Price_Momentum_Lag1")


def micro_neighborhoods(spark: SparkSession, root: str, k: int = 500, seed: int = 42,
                        n_init: int = 10) -> DataFrame:
    """Engineered sales labelled with their micro-neighbourhood."""
    return spatial.add_micro_neighborhoods(_stored_sales(spark, root, [*KEY, "Latitude", "Longitude"]), k=k, seed=seed, n_init=n_init)


def _stored_sales(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Some columns of the engineered sales, stored because clustering reads them first to fit and then to label."""
    return saved(stages.engineer_sales(spark, root).select(*columns), f"{new_job_dir(spark, 'located-sales')}/located_sales")


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return spatial.add_micro_neighborhoods(_stored_sales(spark, root, stages.PLACE_AND_PRICE))


def cluster_monthly_price(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per square foot per micro-neighbourhood and month."""
    return spatial.area_monthly_price(_labelled(spark, root), spatial.LABEL)


def cluster_price_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-neighbourhood's previous observed month price level beside the current one."""
    panel = spatial.area_monthly_price(_labelled(spark, root), spatial.LABEL)
    return spatial.sort_panel(spatial.price_momentum(panel, spatial.LABEL), spatial.LABEL)


SPATIAL_VIEW = [*KEY, "Latitude", "Longitude", "YrMo", "Price_Per_SqFt", spatial.LABEL,
                "Price_Momentum_Lag1", "Distance_to_Coast_Miles"]


def spatial_features(spark: SparkSession, root: str) -> DataFrame:
    """Write engineered sales with micro-neighbourhood, its price momentum and distance to the coast; return them."""
    out = new_job_dir(spark, "spatial-sales")
    return saved(stages.spatial(stages.engineer_sales(spark, root)), f"{out}/spatial_features").select(*SPATIAL_VIEW)


def spatial_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first rows of the spatial features in key order."""
    return metrics.preview(stages.spatial(stages.engineer_sales(spark, root)),
                           ["ListingKey", "Latitude", "Longitude", spatial.LABEL, "Price_Momentum_Lag1",
                            "Distance_to_Coast_Miles"], KEY, n)


# --- whole run and stage files ---------------------------------------------------------

def market_analysis_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole analysis into a fresh folder under the shared checkpoint folder; list its outputs."""
    return run_market_analysis(spark, root, new_job_dir(spark, "market-analysis"))


STAGE_VIEW = ["ListingKey", "extract_month", "UnparsedAddress", "SubdivisionName", "City", "ClosePrice",
              "CloseDate", "Latitude"]


def save_and_reload_stage(spark: SparkSession, root: str) -> DataFrame:
    """Save the cleaned sales as headed delimited text and read them back with the declared schema."""
    cleaned = stages.clean_sales(spark, root)
    path = f"{new_job_dir(spark, 'cleaned-stage')}/cleaned_sales"
    write_dataset(cleaned, path, "csv")
    return read_dataset(spark, path, cleaned.schema, "csv").select(*STAGE_VIEW)


# --- listings to sales -----------------------------------------------------------------

def close_dates(sold: DataFrame) -> DataFrame:
    """The distinct close dates of every listing key with a closed sale: one row per key."""
    return (sold.where((F.col("MlsStatus") == F.lit("Closed")) & F.col("CloseDate").isNotNull())
            .groupBy("ListingKey").agg(F.collect_set("CloseDate").alias("closes")))


def listing_sale_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """New residential listings per county and listing month, how many later closed, and how fast.

    A listing counts as sold when its key has a closed sale on or after its
    listing date. The sold history is reduced to one row per key before the
    join, so the join moves one small row per key; adaptive execution picks
    the join strategy and splits a key that holds a large share of rows.
    """
    listings = stages.enrich_listings(spark, root).where(
        F.col("CountyOrParish").isNotNull() & F.col("year_month").isNotNull())
    closes = close_dates(stages.sold_history(spark, root))
    first_close = F.array_min(F.filter("closes", lambda d: d >= F.col("ListingContractDate")))
    joined = listings.join(closes, "ListingKey", "left").withColumn("first_close", first_close)
    sold = F.col("first_close").isNotNull()
    days = F.when(sold, F.datediff("first_close", "ListingContractDate"))
    out = joined.groupBy("CountyOrParish", "year_month").agg(
        F.count(F.lit(1)).alias("listings"), F.count_if(sold).alias("sold"), F.avg(days).alias("days"))
    return out.select("CountyOrParish", "year_month", "listings", "sold",
                      round2(F.col("sold") / F.col("listings") * F.lit(100.0)).alias("sale_rate"),
                      round2(F.col("days")).alias("mean_days_to_close"))


# Upper edges, in miles, of the distance-to-coast bands; the last band is open-ended.
COAST_BAND_EDGES = [5.0, 10.0, 25.0, 50.0, 100.0]


def coast_distance_bands(spark: SparkSession, root: str) -> DataFrame:
    """Clean-sale volume and price level by band of distance to the coast.

    Bands are ``[0, 5)``, ``[5, 10)``, ``[10, 25)``, ``[25, 50)``, ``[50, 100)``
    and ``100+`` miles of the rounded distance; rows without coordinates are
    left out. One narrow projection and one partially aggregated group-by.
    """
    eng = spatial.add_distance_to_coast(stages.engineer_sales(spark, root))
    d = F.col("Distance_to_Coast_Miles")
    band = F.lit(f"{int(COAST_BAND_EDGES[-1])}+")
    lower = 0.0
    cases = []
    for edge in COAST_BAND_EDGES:
        cases.append((d < F.lit(edge), F.lit(f"{int(lower)}-{int(edge)}")))
        lower = edge
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    banded = eng.where(d.isNotNull()).withColumn("distance_band", expr.otherwise(band))
    return banded.groupBy("distance_band").agg(
        F.count(F.lit(1)).alias("sales"), round2(F.avg("ClosePrice")).alias("ClosePrice"),
        round2(F.avg("Price_Per_SqFt")).alias("Price_Per_SqFt"),
        round2(F.avg("Listing_to_Contract_Days")).alias("Listing_to_Contract_Days"))
