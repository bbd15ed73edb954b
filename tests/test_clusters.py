import random

from planledger.operators.clusters import cluster_of
from tests.support.tables import to_multiset


def test_clustering_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(0)
    points = [(rng.gauss(n % 3, 0.3), rng.gauss(0, 0.3)) for n in range(200)] * 2

    def assign_clusters(num_partitions):
        df = spark.createDataFrame(rng.sample(points, 400), "x double, y double")
        df = df.coalesce(num_partitions)
        return to_multiset(df.withColumn("cluster", cluster_of(df, ["x", "y"], 3)))

    assert assign_clusters(1) == assign_clusters(5)


def test_nearby_distinct_points_get_separate_clusters(spark):
    df = spark.createDataFrame([(0.5,), (0.501,), (0.501,)], "x double")
    assert sorted(to_multiset(df.select(cluster_of(df, ["x"], 6))).values()) == [1, 2]
