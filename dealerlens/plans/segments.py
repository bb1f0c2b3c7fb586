"""Dealer segmentation by monthly sales profile.

Each dealer of the master that sold anything is described by three numbers:

* ``level``        -- log of its mean monthly sales value (months with sales);
* ``seasonality``  -- spread of its month-of-year average sales around its
  overall mean (standard deviation of the 12 month-of-year means over the
  mean; 0 for a flat profile);
* ``tire_share``   -- tire share of its catalog-paired sales value.

The features are standardised and clustered with Spark ML k-means (a
distributed, iterative algorithm; the seed makes it repeatable).  All
feature work happens on dealer-month aggregates; only the small per-dealer
feature table enters the clustering.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlens.functions.rules import DEFAULT_PLAN, IncentivePlan
from dealerlens.operators.monthly import dealer_month_category_totals
from dealerlens.operators.sizing import broadcast_if_small
from dealerlens.plans.reports import dealer_monthly
from dealerlens.session import ensure_checkpoint_dir
from dealerlens.sources.tables import DealerTables

FEATURES = ["level", "seasonality", "tire_share"]


def dealer_profiles(tables: DealerTables, plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Per dealer of the master with sales: level, seasonality, tire share, months."""
    monthly = (dealer_monthly(tables.sales).where(F.col("total_sales").isNotNull())
               .select("dealernumber", "month_start",
                       F.col("total_sales").cast("double").alias("sales")))
    known = broadcast_if_small(tables.dealers.select("dealernumber").distinct(),
                               bound=tables.lookup_rows("dealer_master"))
    monthly = monthly.join(known, "dealernumber", "left_semi")
    by_month_of_year = (monthly.groupBy("dealernumber", F.month("month_start").alias("moy"))
                        .agg(F.avg("sales").alias("moy_sales")))
    season = (by_month_of_year.groupBy("dealernumber")
              .agg(F.coalesce(F.stddev_pop("moy_sales"), F.lit(0.0)).alias("moy_sd")))
    level = (monthly.groupBy("dealernumber")
             .agg(F.avg("sales").alias("mean_sales"), F.count(F.lit(1)).alias("months")))
    cat = (dealer_month_category_totals(tables.sales, tables.parts, plan,
                                        lookup_bound=tables.lookup_rows("part_catalog"))
           .groupBy("dealernumber")
           .agg(F.sum("tire_value").cast("double").alias("tire"),
                F.sum("non_tire_value").cast("double").alias("other")))
    share = F.coalesce(F.col("tire"), F.lit(0.0)) / (
        F.coalesce(F.col("tire"), F.lit(0.0)) + F.coalesce(F.col("other"), F.lit(0.0)))
    return (level.join(season, "dealernumber").join(cat, "dealernumber", "left")
            .select("dealernumber",
                    F.log1p(F.greatest(F.col("mean_sales"), F.lit(0.0))).alias("level"),
                    F.when(F.col("mean_sales") > 0, F.col("moy_sd") / F.col("mean_sales"))
                    .otherwise(F.lit(0.0)).alias("seasonality"),
                    F.coalesce(F.when(F.abs(share) <= 1, share), F.lit(0.0)).alias("tire_share"),
                    F.col("months").cast("int").alias("months")))


def _fit(profiles: DataFrame, k: int, seed: int):
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50),
    ]).fit(profiles)


def dealer_segments(tables: DealerTables, k: int = 4, seed: int = 11,
                    plan: IncentivePlan = DEFAULT_PLAN) -> DataFrame:
    """Segment number (0..k-1) per dealer, with its profile and standardised features."""
    ensure_checkpoint_dir(tables.spark)
    profiles = dealer_profiles(tables, plan).checkpoint()  # clustering reads them many times
    scored = _fit(profiles, k, seed).transform(profiles)
    return scored.select("dealernumber", F.col("segment").cast("int").alias("segment"),
                         *FEATURES, "months",
                         vector_to_array("features").alias("scaled"))


def segment_centres(tables: DealerTables, k: int = 4, seed: int = 11) -> list[list[float]]:
    """The fitted centres in standardised feature space (k small vectors)."""
    model = _fit(dealer_profiles(tables), k, seed)
    return [list(c) for c in model.stages[-1].clusterCenters()]
