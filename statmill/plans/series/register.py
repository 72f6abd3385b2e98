"""Series catalog reports: sector rankings and summaries, hierarchy rollups and successors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmill.actions import run_concurrently
from statmill.functions.numerals import STATISTIC_DECIMALS
from statmill.operators.graphs import find_ancestors, resolve_links
from statmill.operators.joins import enrich_by_key
from statmill.operators.ranking import top_per_group
from statmill.operators.selection import filter_equals
from statmill.plans.reports.headline import best_year
from statmill.sources.inputs import read_input
from statmill.sources.points import (
    INDEX_DURATION,
    PARTIAL_SUM,
    YEAR_VALUES,
    read_pivoted_years,
)
from statmill.storage.scratch import materialize


def _get_code_labels(codes: DataFrame, kind: str) -> DataFrame:
    return filter_equals(codes, kind=kind).selectExpr(
        f"code {kind}_code", f"label {kind}_label"
    )


def _join_points_with_catalog(pivoted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Join the pivoted years to the catalog and explode them to one row per point.

    ``nth`` is 0 once per series and year, so counting those rows avoids a distinct aggregate.
    """
    points = F.posexplode(F.array_compact(F.expr(YEAR_VALUES))).alias("nth", "value")
    return pivoted.join(catalog, "series_id").select("*", points)


def sector_leaders(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top series per sector and duration code, ranked by their highest yearly sum."""
    group_keys = ["sector_code", "duration_code"]
    catalog = read_input(spark, data_dir, "series_catalog").dropna(subset=group_keys)
    codes = read_input(spark, data_dir, "code_lists")
    yearly_sums = read_pivoted_years(spark, data_dir).withColumn(
        "yearly_sum", F.expr(PARTIAL_SUM)
    )
    best_years = best_year(yearly_sums).join(catalog, "series_id")
    leaders = top_per_group(
        best_years, group_keys, [F.desc("max_value"), "series_id"], count
    )
    for kind in ("sector", "measure"):
        leaders = enrich_by_key(
            leaders, _get_code_labels(codes, kind), [f"{kind}_code"]
        )
    return leaders.select(
        *group_keys,
        "place",
        "series_id",
        "best_year",
        "max_value",
        "sector_label",
        "measure_label",
    )


def sector_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly mean and standard deviation per sector and measure, per sector, and overall.

    Every level is grouped by ``duration_code``, so index levels and percent changes are not mixed.
    """
    catalog = read_input(spark, data_dir, "series_catalog")
    keys = ["duration_code", "year", "sector_code", "measure_code"]
    level = F.expr(
        "CASE grouping_id() WHEN 0 THEN 'measure' WHEN 1 THEN 'sector' ELSE 'all' END"
    )
    summary = (
        _join_points_with_catalog(read_pivoted_years(spark, data_dir), catalog)
        .groupingSets([keys, keys[:3], keys[:2]], *keys)
        .agg(
            level.alias("level"),
            F.expr("count_if(nth = 0) AS n_series"),
            F.count("*").alias("n_points"),
            F.round(F.avg("value"), STATISTIC_DECIMALS).alias("mean_value"),
            F.round(F.stddev_samp("value"), STATISTIC_DECIMALS).alias("stddev_value"),
        )
    )
    return summary.select(
        *keys[:2],
        "level",
        *keys[2:],
        "n_series",
        "n_points",
        "mean_value",
        "stddev_value",
    )


def sector_tree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly index series statistics through a sector hierarchy of any depth.

    Points are pre-aggregated by sector, so only the subtotals are joined to the hierarchy.
    """
    catalog = filter_equals(
        read_input(spark, data_dir, "series_catalog"), duration_code=INDEX_DURATION
    )
    sectors = filter_equals(read_input(spark, data_dir, "code_lists"), kind="sector")
    sector_totals = (
        _join_points_with_catalog(read_pivoted_years(spark, data_dir), catalog)
        .groupBy(F.col("sector_code").alias("node"), "year")
        .agg(
            F.expr("count_if(nth = 0) AS n_series"),
            F.count("*").alias("n_points"),
            F.sum("value").alias("total"),
        )
    )
    totals, ancestors = run_concurrently(
        spark,
        lambda: materialize(sector_totals),
        lambda: find_ancestors(
            sectors.selectExpr("code AS node", "parent_code AS parent")
        ),
    )
    return (
        totals.join(ancestors, "node")
        .join(sectors.selectExpr("code AS ancestor", "label"), "ancestor")
        .groupBy(F.col("ancestor").alias("sector_code"), "year", "label")
        .agg(
            F.sum("n_series").alias("n_series"),
            F.sum("n_points").alias("n_points"),
            (F.sum("total") / F.sum("n_points")).alias("mean_value"),
        )
    )


def series_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve every discontinued series to its final replacement.

    The status is ``resolved``, ``unknown`` (final ID not in the catalog) or ``loop`` (a cycle).
    """
    catalog = read_input(spark, data_dir, "series_catalog")
    links = catalog.selectExpr("series_id AS node", "replaced_by AS target").dropna()
    catalog_ids = catalog.selectExpr("series_id AS target", "true AS listed")
    return enrich_by_key(resolve_links(links), catalog_ids, ["target"]).selectExpr(
        "node AS series_id",
        """CASE WHEN hops IS NULL THEN 'loop'
                WHEN listed THEN 'resolved'
                ELSE 'unknown' END AS status""",
        "target AS final_id",
        "int(hops) AS hops",
    )
