import pytest
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.operators import profiling
from orderstar.plans.build import StarBuild
from orderstar.sources.raw import read_raw
from tests.helpers import assert_same_rows, data_dir, spark_frame


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("cutoff", ["2023-01-01 00:00:00", "2024-07-01 00:00:00"])
def test_restatement_equals_rebuilding_from_loaded_rows(spark, folder, cutoff):
    raw = read_raw(spark, data_dir(folder))
    loaded = raw["shop_orders"].filter(F.col("created_at") <= q.utc_instant(cutoff))
    as_of = StarBuild(spark, loaded, raw["shop_customers"], raw["shop_products"]).mart_monthly_revenue
    final = StarBuild(spark, raw["shop_orders"], raw["shop_customers"], raw["shop_products"]).mart_monthly_revenue
    expected = profiling.revenue_restatement(as_of, final)
    got = q.monthly_revenue_restatement(spark, data_dir(folder), cutoff)
    assert_same_rows(got, spark_frame(expected), rel=0)
    rows = got.collect()
    assert all(r["orders_as_of"] <= r["orders_final"] for r in rows)


def test_late_arrival_lag_uses_utc_load_date(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 5, 23, 30, tzinfo=dt.timezone.utc), 2023, 1),
         (dt.datetime(2023, 1, 20), dt.datetime(2023, 1, 19, 1, 0, tzinfo=dt.timezone.utc), 2023, 1)],
        "order_date timestamp_ntz, created_at timestamp, order_year int, order_month int",
    )
    r = profiling.late_arrival_profile(df).first()
    assert (r["orders"], r["late_orders"], r["max_lag_days"], r["late_share"]) == (2, 1, 63, 0.5)
