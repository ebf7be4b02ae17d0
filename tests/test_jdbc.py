"""Partitioned JDBC reads against an in-memory, in-process Derby database."""

import os
import uuid

from pyspark.sql import functions as F

from keelson.sources.tables import read_jdbc_table


def test_jdbc_read_in_slices(spark, data_dir):
    url = f"jdbc:derby:memory:k{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    src = (spark.read.parquet(os.path.join(data_dir, "target_projects.parquet"))
           .select("id", "title", F.monotonically_increasing_id().alias("n")))
    src.write.jdbc(url, "TARGET", mode="overwrite", properties=props)
    by_range = read_jdbc_table(spark, url, "TARGET", columns=["id", "title"], partition_column="n",
                               lower=0, upper=src.count(), partitions=4, properties=props)
    by_pred = read_jdbc_table(spark, url, "TARGET", columns=["id", "title"], partitions=3,
                              predicates=[f'MOD(LENGTH("id"), 3) = {i}' for i in range(3)], properties=props)
    want = sorted(tuple(r) for r in src.select("id", "title").collect())
    assert by_range.rdd.getNumPartitions() == 4 and by_pred.rdd.getNumPartitions() == 3
    assert sorted(tuple(r) for r in by_range.collect()) == want
    assert sorted(tuple(r) for r in by_pred.collect()) == want
