"""Queries without reference SQL, checked against brute force or exact counts."""

from pyspark.sql import functions as F

from testdata import data_dir
from roadflow.operators import speed as speed_ops
from roadflow.plans import spatial, speed
from roadflow.sources.tables import read_table


def _components(points, linked):
    parent = {p: p for p in points}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    pts = sorted(points)
    for i, a in enumerate(pts):
        for b in pts[i + 1:]:
            if linked(a, b):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {p: find(p) for p in points}


def test_incident_clusters_brute_force(spark):
    out = spatial.incident_location_clusters(spark, data_dir("odd")).collect()
    pts = {(r.latitude, r.longitude) for r in out}
    comp = _components(pts, lambda a, b: abs(a[0] - b[0]) <= 0.0005 and abs(a[1] - b[1]) <= 0.0005)
    for r in out:
        assert (r.cluster_lat, r.cluster_lon) == comp[(r.latitude, r.longitude)]
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(r.cluster_size == sizes[(r.cluster_lat, r.cluster_lon)] for r in out)


def test_map_markers_layers(spark):
    out = spatial.map_markers(spark, data_dir("odd"))
    rows = out.collect()
    assert {r.layer for r in rows} <= {"incidents", "images", "vms"}
    assert all(r.latitude not in (None, 0) and r.longitude not in (None, 0) for r in rows)
    assert out.groupBy("layer").count().where(F.col("count") > 500).count() == 0
    assert spatial.map_markers(spark, data_dir("odd"), layers=("nothing",)).count() == 0


def test_quantiles_within_rank_tolerance(spark):
    out = {(r.road_name, r.hour_of_day): r for r in speed.approx_band_quantiles(spark, data_dir("odd")).collect()}
    log = read_table(spark, data_dir("odd"), "speedband_log")
    bands = {}
    for r in log.collect():
        if r.speed_band is None:
            continue
        t = r.logged_at
        hour = (int(t[11:13]) + 8) % 24
        bands.setdefault((r.road_name, hour), []).append(r.speed_band)
    for key, vals in bands.items():
        row = out[key]
        n = len(vals)
        assert row.readings == n
        for q, v in ((0.5, row.median_band), (0.9, row.p90_band)):
            assert v in vals
            assert sum(x <= v for x in vals) >= (q - 0.01) * n
            assert sum(x < v for x in vals) <= (q + 0.01) * n


def test_road_components_brute_force(spark):
    out = {r.link_id: (r.component_id, r.component_size)
           for r in spatial.road_network_components(spark, data_dir("odd")).collect()}
    latest = speed_ops.latest_per_link_all_roads(read_table(spark, data_dir("odd"), "speedband_log")).collect()
    links = {}
    for r in latest:
        coords = (r.slat, r.slon, r.elat, r.elon)
        if r.link_id is None or any(c is None or c == 0 for c in coords):
            continue
        links[r.link_id] = {(_half_up(r.slat), _half_up(r.slon)), (_half_up(r.elat), _half_up(r.elon))}
    comp = _components(set(links), lambda a, b: bool(links[a] & links[b]))
    sizes = {}
    for root in comp.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert out == {link: (comp[link], sizes[comp[link]]) for link in links}


def _half_up(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


def test_results_do_not_depend_on_partitioning(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            rows = spatial.sign_incident_counts(spark, data_dir("sf0.001")).collect()
            rows += speed.jam_onsets_per_link(spark, data_dir("sf0.001")).collect()
            results.append(sorted(map(str, rows)))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
