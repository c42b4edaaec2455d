"""Page, vector and pipeline operators against brute force."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from equilens.llm import near_vectors, nearest, warc
from equilens.llm.components import connected_components
from equilens.llm.store import shared_folder


def test_archives_keep_equal_pages_once(spark):
    # Made-up pages with repeated bodies and odd addresses.
    long = "<p>" + "é" * 80
    rows = [(5, "http://a.example/x", long), (2, "http://b.a.example/", long), (9, None, None), (7, "http://a.example/x", "short"), (8, "no address\r\nX: y", "short"), (1, "http://a.example/x", long + "!")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    folder = shared_folder(spark, "warc")
    captures = warc.write_archives(pages, folder)
    index = warc.CaptureIndex.write(captures, f"{folder}/index")
    keys = pages.select(warc.url_key(F.col("url")).alias("url_key"))
    got = {r["page_id"]: r for r in warc.read_records(index.find(keys), folder).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        body = (html or "").encode()
        r = got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 2) if page_id == 5 else ("response", None))
        assert r["payload"] is None if page_id == 5 else bytes(r["payload"]) == body
    one = index.find(keys.filter("url_key = 'example,a)/x'"))
    assert sorted(r["page_id"] for r in one.collect()) == [1, 5, 7]


def vectors(spark, kind="double"):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    points = np.round(centres[rng.integers(0, 6, 400)] * 40 + rng.normal(size=(400, 8)) * 9)
    points[50:80] = points[50]
    rows = [(i, [float(x) for x in p], i % 3) for i, p in enumerate(points)]
    odd = [(400, None, 1), (401, [0.0] * 8, 1), (402, [float("nan")] * 8, 1), (403, [None] * 8, 1), (404, rows[0][1], None)]
    return points, spark.createDataFrame(rows + odd, f"id long, vector array<{kind}>, `group` int").repartition(3)


def test_nearest_by_product_equals_brute_force(spark):
    points, df = vectors(spark)
    queries = df.withColumn("is_query", F.col("id") % 20 == 0)
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in nearest.nearest_by_product(queries, 5).collect() if r["query_id"] < 400}
    # Rows 401 (zeros) and 404 (a copy of row 0) are candidates as well.
    ids, table = [*range(400), 401, 404], np.vstack([points, np.zeros(8), points[0]]).astype(int)
    for q in range(0, 400, 20):
        best = sorted((-int(table[q] @ v), i) for i, v in zip(ids, table, strict=True) if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in best]
    assert nearest.nearest_by_product(queries.limit(0), 5).count() == 0


def test_nearest_splits_large_cells_and_keeps_lengths_apart(spark, monkeypatch):
    # Few rows to a task, so that queries and candidates are dealt to several.
    monkeypatch.setattr(nearest, "GROUP_BYTES", 64)
    monkeypatch.setattr(nearest, "SLICE_ROWS", 100)
    rng = np.random.default_rng(8)
    # Two lengths, many ties, and numbers whose products only fit a long.
    tables = {3: rng.integers(-3, 4, (250, 3)), 5: rng.integers(-(2**29), 2**29, (60, 5))}
    rows = [(i * 10 + n, [float(x) for x in v], i % 4 == 0, "clash") for n, t in tables.items() for i, v in enumerate(t)]
    df = spark.createDataFrame(rows, "id long, vector array<double>, is_query boolean, score string").repartition(3)
    want = set()
    for n, t in tables.items():
        for q in range(0, len(t), 4):
            best = sorted((-int(t[q] @ v), i) for i, v in enumerate(t) if i != q)[:7]
            want |= {(q * 10 + n, rank, i * 10 + n, -s) for rank, (s, i) in enumerate(best, 1)}
    got = [tuple(r) for r in nearest.nearest_by_product(df, 7).collect()]
    assert len(got) == len(want) and set(got) == want


def test_vector_links_equal_brute_force(spark):
    points, df = vectors(spark)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    group = np.arange(400) % 3
    linked = (unit @ unit.T >= 0.9) & (group[:, None] == group)
    np.fill_diagonal(linked, False)
    component = np.arange(400)
    while True:
        new = np.minimum(component, np.where(linked, component, 999).min(1))
        if (new == component).all():
            break
        component = new
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in near_vectors.link_vectors(df, 0.9).collect()}
    assert linked.sum() > 1000
    assert got == {i: (int(linked[i].sum()), int(component[i])) for i in range(400)} | {i: (0, i) for i in range(400, 405)}
    assert near_vectors.link_vectors(df.limit(0)).count() == 0


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(30)] + [(100, n) for n in range(101, 120)] + [(7, 7), (200, 200), (119, 90)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 31)} | {i: 90 for i in range(100, 120)}


def test_pipeline_keeps_columns_and_drops_copies(spark, data_dir):
    from corpus_pipeline import STAGES, run

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    good = STAGES[0][1](spark, docs, data_dir).cache()
    distinct = STAGES[1][1](spark, good, data_dir)
    assert good.columns == distinct.columns == docs.columns
    assert 0 < distinct.count() < good.count() < docs.count()
    assert run(spark, data_dir).count() > 0


def test_vectors_that_point_the_same_way_are_linked(spark):
    rows = [(i, [x * (1 + i) for x in (3.0, 1.0, 2.0)], 1) for i in range(12)] + [(20 + i, [-(1.0 + i), 0.3, 0.7], 1) for i in range(2)]
    got = {r["id"]: (r["n_links"], r["component_id"]) for r in near_vectors.link_vectors(spark.createDataFrame(rows, "id long, vector array<double>, `group` int"), 0.999).collect()}
    assert [got[i] for i in range(12)] == [(11, 0)] * 12
