from pyspark.sql import functions as F

from chargepulse.operators import kpis
from chargepulse.plans import queries
from chargepulse.plans.fact_table import read_fact_table, write_fact_table
from chargepulse.session import fresh_dir
from tests.test_plans import plan


def test_kpis_from_the_fact_table_equal_the_jobs(spark, small_dir):
    path = fresh_dir(spark, "t-facts")
    write_fact_table(spark, small_dir, path)
    t = read_fact_table(spark, path)
    assert sorted(map(tuple, kpis.top_provinces(t).collect())) == sorted(map(tuple, queries.top_provinces(spark, small_dir).collect()))
    assert sorted(map(tuple, kpis.hourly_revenue(t).collect())) == sorted(map(tuple, queries.hourly_revenue(spark, small_dir).collect()))


def test_day_filters_prune_partitions(spark, small_dir):
    path = fresh_dir(spark, "t-facts-prune")
    write_fact_table(spark, small_dir, path)
    day = read_fact_table(spark, path).filter(F.col("day_key") == "20260305")
    assert "PartitionFilters: [isnotnull(day_key" in plan(kpis.hourly_revenue(day))
