"""Published messages read back equal the DuckDB statements of what was published."""

import math
import os
from collections import Counter

import duckdb
import pytest

from shopstream.sources import topics
from shopstream.plans import publish

TABLES = ["event_records", "activity_records"]


def _norm(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql", [
    ("publish_user_events", publish.PUBLISHED_EVENTS_SQL),
    ("publish_user_activity", publish.PUBLISHED_ACTIVITY_SQL),
    ("topic_roundtrip", publish.ROUNDTRIP_ACTIVITY_SQL),
])
def test_matches_sql(spark, data_root, scale, name, sql):
    d = os.path.join(data_root, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    want = Counter(_norm(r) for r in con.execute(sql).fetchall())
    df = getattr(publish, name)(spark, d)
    got = Counter(_norm(tuple(r)) for r in df.collect())
    assert got == want


def test_a_second_publish_adds_to_the_topic(spark, tmp_path):
    path = str(tmp_path / "topic")
    for text in ("a", "b"):
        rows = spark.createDataFrame([(key, text) for key in ("u1", "u2", None)], "key string, value string")
        topics.write_topic_folder(rows, path, "t")
    found = topics.read_topic(spark, path).collect()
    assert len(found) == 6
    assert len({r.partition for r in found if r.key == "u1"}) == 1
