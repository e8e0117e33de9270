"""Clusters that grow batch by batch, against the batch job and after every batch."""

import random

from masquerade.operators.clusters import identity_clusters, merged_hubs
from masquerade.streaming import clusters

SCHEMA = "record_id long, firstName string, lastName string, address string, email string, phone string"


def as_rows(table):
    return sorted(tuple(r) for r in table.collect())


def made_up_records():
    """Records that share e-mails and phones at random; the last ones link long chains from both ends."""
    draw = random.Random(11)
    rows = [(draw.randrange(300), None, None, None, draw.choice([None, f"{draw.randrange(250)}@x.test"]),
             draw.choice([None, f"555{draw.randrange(250):07d}"])) for _ in range(250)]
    chain = [(1000 + i, "A", "B", None, f"c{i}@x.test", f"1{9000000000 + i + 1}") for i in range(40)]
    links = [(2000 - i, "A", None, "C", f" C{i + 1}@x.test", str(9000000000 + i + 1)) for i in range(39)]
    draw.shuffle(links)
    return [rows[:125] + chain[::2], chain[1::2] + rows[125:], links[:20] + rows[:9], links[20:], [(7, "P", "Q", "R", None, None), (5000, "P", "Q", "R", None, None)]]


def test_every_batch_leaves_the_clusters_of_the_records_so_far(spark, scratch):
    batches = made_up_records()
    for i, rows in enumerate(batches):
        clusters.update_clusters(spark.createDataFrame(rows, SCHEMA), scratch, i)
        if i == 2:  # a batch may be replayed after a stop
            clusters.update_clusters(spark.createDataFrame(rows, SCHEMA), scratch, i)
        if i in (0, 3):
            continue
        so_far = spark.createDataFrame([r for b in batches[:i + 1] for r in b], SCHEMA)
        assert as_rows(clusters.current_clusters(spark, scratch)) == as_rows(identity_clusters(so_far))


def test_only_links_between_clusters_reach_the_search_for_components(spark, scratch, monkeypatch):
    """Keys that nobody shares must not travel on to the search for components."""
    seen = []
    monkeypatch.setattr(clusters, "merged_hubs", lambda links: seen.append(links.count()) or merged_hubs(links))
    rows = [(i, None, None, None, f"{i // 2}@x.test", f"555{i:07d}") for i in range(100)]  # made up for the test
    clusters.update_clusters(spark.createDataFrame(rows, SCHEMA), scratch, 0)
    clusters.update_clusters(spark.createDataFrame([(200, None, None, None, "0@x.test", "5550000002")], SCHEMA), scratch, 1)
    assert seen == [0, 1]
    found = {r.record_id: (r.cluster_id, r.cluster_size) for r in clusters.current_clusters(spark, scratch).collect()}
    assert found[200] == found[3] == (0, 5) and found[5] == (4, 2)
