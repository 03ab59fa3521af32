"""Approximate aggregates within their bounds, graphs against brute force, the forecast
against its baseline."""

import math
from collections import defaultdict, deque

from flightlens.plans import analytics as AN
from flightlens.plans import duckdb_sql as Q
from tests.oracle import duckdb_rows

DELAYS = (f"{Q.ARCHIVE_CTES} SELECT airport, CASE WHEN feed = 'arrivals' THEN 'arrival' ELSE 'departure' END, "
          f"{Q.delay(Q.side_ts('actual'), Q.side_ts('scheduled'))} AS d FROM latest "
          f"WHERE feed IN ('arrivals','departures')")


def test_delay_quantiles_within_rank_error(spark, sf001):
    groups = defaultdict(list)
    for a, d, v in duckdb_rows(sf001, DELAYS)[1]:
        if v is not None:
            groups[(a, d)].append(v)
    rows = AN.approx_delay_quantiles(spark, sf001).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = sorted(groups[(r.airport, r.direction)])
        n = len(values)
        assert r.flights == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            allowed = {values[k - 1] for k in range(1, n + 1) if abs(k - target) <= 0.01 * n}
            assert got in allowed


def test_distinct_flights_within_error(spark, sf001):
    exact = dict(((a, d), n) for a, d, n in duckdb_rows(sf001, (
        f"WITH {Q.RECS} SELECT airport, CAST(timezone('UTC', {Q.event_time()}) AS DATE) AS day, "
        f"count(DISTINCT fa_flight_id) FROM recs WHERE fa_flight_id IS NOT NULL AND {Q.event_time()} IS NOT NULL "
        f"GROUP BY ALL"))[1])
    got = {(r.airport, r.day): r.flights_estimate for r in AN.approx_distinct_flights(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.05
    assert sum(e <= 0.02 for e in errors) >= 0.95 * len(errors)


def _edges(sf):
    sql = (f"{Q.ARCHIVE_CTES} SELECT airport, {Q.code_of(Q.counterpart())} AS c, {Q.code_of('origin')} AS o, "
           f"{Q.code_of('destination')} AS d FROM latest")
    return duckdb_rows(sf, sql)[1]


def _valid(code):
    import re
    return code not in (None, "") and not re.fullmatch(Q.POSITION_RE, code)


def test_components_match_union_find(spark, sf001):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for airport, c, _, _ in _edges(sf001):
        find(airport)
        if _valid(c):
            ra, rb = find(airport), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for node in parent:
        members[find(node)].append(node)
    want = {node: min(group) for group in members.values() for node in group}
    got = {r.code: r.component for r in AN.route_network_components(spark, sf001).collect()}
    assert got == want


def test_reachability_matches_bfs(spark, sf001):
    adj = defaultdict(set)
    for _, _, o, d in _edges(sf001):
        if _valid(o) and _valid(d):
            adj[o].add(d)
    hubs = [r[0] for r in duckdb_rows(sf001, "SELECT airport FROM hubs")[1]]
    want = {}
    for hub in hubs:
        seen, queue = {hub: 0}, deque([hub])
        while queue:
            x = queue.popleft()
            for y in adj[x]:
                if y not in seen:
                    seen[y] = seen[x] + 1
                    queue.append(y)
        want.update({(hub, c): n for c, n in seen.items() if c != hub})
    got = {(r.hub, r.code): r.legs for r in AN.airport_reachability(spark, sf001).collect()}
    assert got == want


def test_forecast_beats_route_median(spark, sf001):
    q = AN.delay_forecast_quality(spark, sf001).first()
    assert q.test_rows > 0
    assert q.model_error <= 0.95 * q.baseline_error
    assert AN.delay_forecast(spark, sf001).count() == q.test_rows


def test_long_chain_is_one_component_and_wholly_reachable(spark):
    from flightlens.operators import graph as G
    codes = [f"C{i * 37 % 131:03d}" for i in range(131)]
    edges = list(zip(codes, codes[1:], strict=False))
    nodes = spark.createDataFrame([(c,) for c in codes], "code string")
    found = G.connected_components(nodes, spark.createDataFrame(edges, "a string, b string")).collect()
    assert len(found) == 131 and {r.component for r in found} == {"C000"}


def test_baseline_takes_the_mean_of_the_middle_two(spark):
    """Delays made up for the test; rows without a code get the median of all."""
    from flightlens.operators import forecast
    schema = "airport string, origin_code string, delay long"
    train = spark.createDataFrame([("H", "A", 0), ("H", "A", 5), ("H", "", 90), ("H", None, 91), ("H", "B", 7)], schema)
    test = spark.createDataFrame([("H", "A", 0), ("H", "", 0), ("H", None, 0), ("K", "A", 0)], schema)
    found = {(r.airport, r.origin_code): r.baseline_delay for r in forecast.baseline(train, test).collect()}
    assert found == {("H", "A"): 2.5, ("H", ""): 7.0, ("H", None): 7.0, ("K", "A"): 7.0}
