"""Approximate counts within their error bounds; graph jobs against brute force."""

from __future__ import annotations

import datetime as dt
import heapq
from collections import defaultdict

from flowsift.plans import archive, capture, graphs
from flowsift.plans.reference_sql import LINES_CTE, established, start_time


def _within(pairs, tolerance=0.05, share=0.95, worst=0.10):
    errs = [abs(est - exact) / exact for est, exact in pairs if exact]
    assert errs
    assert sum(e <= tolerance for e in errs) / len(errs) >= share
    assert max(errs) <= worst


def test_approx_port_spread(spark, duck, tables_dir):
    est = {(r[0], r[1]): r[2] for r in capture.approx_port_spread(spark, tables_dir).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck.execute(capture.PORT_SPREAD_SQL).fetchall()}
    assert set(est) == set(exact)
    _within([(est[k], exact[k]) for k in exact])


def test_approx_hourly_distinct_sources(spark, duck, tables_dir):
    est = {(r[0], r[1]): r[2] for r in capture.approx_hourly_distinct_sources(spark, tables_dir).collect()}
    sql = f"""WITH {LINES_CTE}
      SELECT parts[8], date_trunc('hour', {start_time('parts[1]')}) h, count(DISTINCT parts[4])
      FROM lp WHERE n_fields >= 8 AND parts[8] IN ('445','3389') AND {start_time('parts[1]')} IS NOT NULL GROUP BY ALL"""
    exact = {(r[0], r[1]): r[2] for r in duck.execute(sql).fetchall()}
    assert set(est) == set(exact)
    _within([(est[k], exact[k]) for k in exact])


def test_approx_daily_distinct_addresses(spark, duck, tables_dir):
    est = {r[0]: (r[1], r[2]) for r in archive.approx_daily_distinct_addresses(spark, tables_dir).collect()}
    sql = """SELECT flow_date, count(DISTINCT SrcAddr), count(DISTINCT DstAddr) FROM flow_archive
             WHERE flow_date IS NOT NULL GROUP BY flow_date"""
    exact = {r[0]: (r[1], r[2]) for r in duck.execute(sql).fetchall()}
    assert set(est) == set(exact)
    _within([(est[k][0], exact[k][0]) for k in exact] + [(est[k][1], exact[k][1]) for k in exact])


def test_components_match_union_find(spark, duck, tables_dir):
    got = {r["ip"]: r["component"] for r in graphs.host_contact_components(spark, tables_dir).collect()}
    rows = duck.execute(f"SELECT SrcAddr, DstAddr FROM flow_archive WHERE {established()}").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in rows:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: min(vs, key=lambda s: s.encode()) for vs in members.values() for v in vs}
    assert got == want


def test_infection_spread_matches_earliest_arrival(spark, duck, tables_dir):
    seeds = {ip: t for ip, t in graphs.DEFAULT_SEEDS}
    got = {r["ip"]: r["infected_at"] for r in graphs.infection_spread_trace(spark, tables_dir).collect()}
    edges = duck.execute(
        f"SELECT SrcAddr, DstAddr, {start_time('StartTime')} t FROM flow_archive "
        f"WHERE Dport = '445' AND {established()} AND {start_time('StartTime')} IS NOT NULL"
    ).fetchall()
    out = defaultdict(list)
    for s, d, t in edges:
        out[s].append((t, d))
    best = dict(seeds)
    heap = [(t, ip) for ip, t in seeds.items()]
    heapq.heapify(heap)
    while heap:
        t, u = heapq.heappop(heap)
        if best.get(u) != t:
            continue
        for et, v in out[u]:
            if et >= t and (v not in best or et < best[v]):
                best[v] = et
                heapq.heappush(heap, (et, v))
    assert got == best
    assert all(isinstance(v, dt.datetime) for v in got.values())


def test_components_of_a_long_chain(spark):
    from flowsift.operators import graph

    # A made-up chain of 64 hosts, edges in both directions, listed out of order.
    names = [f"h{i:04d}" for i in range(64)]
    pairs = [(names[i], names[i + 1]) for i in range(63)]
    pairs = pairs[::2] + pairs[1::2]
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "a string, b string")
    vertices = spark.createDataFrame([(n,) for n in names], "v string")
    got = graph.connected_components(vertices, edges).collect()
    assert len(got) == 64 and {r["component"] for r in got} == {"h0000"}
