"""Reading a source table over JDBC with the declared schema, against an
in-process Derby database (embedded driver shipped with Spark; no server)."""

from __future__ import annotations

import uuid

from parcelcap.sources.tables import read_source


def test_jdbc_round_trip(spark):
    url = f"jdbc:derby:memory:src{uuid.uuid4().hex[:8]};create=true"
    rows = [(1, "A1", 1), (2, "B_2", 0), (3, None, None)]
    df = spark.createDataFrame(rows, "id BIGINT, code STRING, allowed INT")
    df.write.format("jdbc").options(url=url, dbtable="location_sector",
                                    driver="org.apache.derby.jdbc.EmbeddedDriver").save()
    back = read_source(
        spark, "location_sector", url, fmt="jdbc",
        options={"driver": "org.apache.derby.jdbc.EmbeddedDriver", "partitionColumn": "id",
                 "lowerBound": "1", "upperBound": "4", "numPartitions": "2"},
    )
    assert back.rdd.getNumPartitions() == 2
    assert sorted(back.collect(), key=lambda r: r.id) == sorted(df.collect(), key=lambda r: r.id)
