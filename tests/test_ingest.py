"""Ingest: validation, flattening, table checks and idempotent appends.

The Spark jobs are compared with a plain-Python reading of the same rules
over the landed fetches, and with hand-built payloads for each rule.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest

from helpers import dataset
from stationflow import schemas
from stationflow.plans import ingest as I
from stationflow.sources import tables

INT_TEXT = re.compile(r"\s*[+-]?[0-9]+(_[0-9]+)*\s*")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?")
MISSING = object()


def is_int(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, int):
        return True
    if isinstance(v, float):
        return v.is_integer()
    return isinstance(v, str) and INT_TEXT.fullmatch(v) is not None


def to_int(v):
    return int(v) if not isinstance(v, str) else int(v.strip().replace("_", ""))


def is_num(v):
    if isinstance(v, bool):
        return False
    if isinstance(v, (int, float)):
        return True
    if isinstance(v, str):
        try:
            float(v.strip())
            return "_" not in v
        except ValueError:
            return False
    return False


def opt(v, check):
    return v is MISSING or v is None or check(v)


def station_ok(s):
    if not isinstance(s, dict):
        return False

    def g(k):
        return s.get(k, MISSING)

    extra = g("extra")
    extra_ok = extra is MISSING or extra is None or (isinstance(extra, dict)
                                                     and opt(extra.get("uid", MISSING), lambda u: isinstance(u, str)))
    return (isinstance(g("id"), str) and isinstance(g("name"), str) and isinstance(g("timestamp"), str)
            and is_num(g("latitude")) and is_num(g("longitude")) and g("free_bikes") is not MISSING
            and g("free_bikes") is not None and is_int(g("free_bikes")) and opt(g("empty_slots"), is_int)
            and extra_ok)


def vehicle_ok(v):
    if not isinstance(v, dict):
        return False

    def g(k):
        return v.get(k, MISSING)

    return (isinstance(g("id"), str) and isinstance(g("timestamp"), str) and is_num(g("latitude"))
            and is_num(g("longitude")) and opt(g("extra"), lambda x: isinstance(x, dict))
            and opt(g("kind"), lambda x: isinstance(x, str)))


def network_ok(n):
    if not isinstance(n, dict):
        return False

    def g(k):
        return n.get(k, MISSING)

    company = g("company")
    loc = g("location")
    company_ok = isinstance(company, str) or (isinstance(company, list) and all(isinstance(c, str) for c in company))
    loc_ok = (isinstance(loc, dict) and isinstance(loc.get("city"), str) and isinstance(loc.get("country"), str)
              and is_num(loc.get("latitude", MISSING)) and is_num(loc.get("longitude", MISSING)))
    vehicles = g("vehicles")
    return (isinstance(g("id"), str) and isinstance(g("name"), str) and isinstance(g("href"), str) and company_ok
            and loc_ok and opt(g("gbfs_href"), lambda x: isinstance(x, str))
            and opt(g("ebikes"), lambda x: isinstance(x, bool))
            and isinstance(g("stations"), list) and all(station_ok(s) for s in g("stations"))
            and (vehicles is MISSING or vehicles is None
                 or (isinstance(vehicles, list) and all(vehicle_ok(v) for v in vehicles))))


def document(row):
    if row.http_status != 200 or row.body is None:
        return None
    try:
        doc = json.loads(row.body)
    except ValueError:
        return None
    net = doc.get("network", MISSING) if isinstance(doc, dict) else MISSING
    return net if network_ok(net) else None


def parse_time(text):
    if text is None or not ISO.fullmatch(text):
        return None
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00") if text.endswith("Z") else text)
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def flatten(row, net):
    out = []
    for pos, s in enumerate(net["stations"]):
        fb = to_int(s["free_bikes"])
        es = s.get("empty_slots")
        es = 0 if es is None else to_int(es)
        extra = s.get("extra")
        slots = fb + es
        if isinstance(extra, dict) and "slots" in extra and extra["slots"] is not None and is_int(extra["slots"]):
            slots = to_int(extra["slots"])
        ts = s["timestamp"]
        if ts.endswith("Z") and "+" in ts:
            ts = ts[:-1]
        canon = None
        if isinstance(extra, dict):
            canon = {k: extra.get(k) for k in ("uid", "renting", "returning", "last_updated", "has_ebikes", "ebikes",
                                               "payment", "payment_terminal", "slots", "rental_uris")}
            if "payment-terminal" in extra and extra["payment-terminal"] is not None:
                canon["payment_terminal"] = extra["payment-terminal"]
        out.append((row.fetch_id, pos, s["id"], s["name"], float(s["latitude"]), float(s["longitude"]), fb, es,
                    slots, net["location"]["city"], json.dumps(canon, sort_keys=True) if canon is not None else None,
                    ts, parse_time(ts)))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark):
    d = dataset(request.param)
    return d, tables.read_feed_fetches(spark, d)


def test_validation_matches_the_rules(spark, landed):
    _, fetches = landed
    got = sorted((r.fetch_id, r.valid) for r in I.validate_feed_payloads(fetches).collect())
    want = sorted((r.fetch_id, document(r) is not None) for r in fetches.collect())
    assert got == want
    rejected = [r for r in I.validate_feed_payloads(fetches).collect() if not r.valid]
    assert all(r.error for r in rejected)


def test_flattening_matches_the_rules(spark, landed):
    _, fetches = landed
    got = sorted((r.fetch_id, r.position, r.station_id, r.name, r.latitude, r.longitude, r.free_bikes,
                  r.empty_slots, r.slots, r.city,
                  json.dumps(json.loads(r.extra), sort_keys=True) if r.extra is not None else None,
                  r.timestamp_text, r.timestamp) for r in I.flatten_feed_stations(fetches).collect())
    want = []
    for r in fetches.collect():
        net = document(r)
        if net is not None:
            want.extend(flatten(r, net))
    assert got == sorted(want)


def test_valid_and_rejected_add_up(spark, landed):
    _, fetches = landed
    assessed = I.validate_feed_payloads(fetches)
    assert assessed.count() == fetches.count()
    assert assessed.where("valid").count() + assessed.where("NOT valid").count() == fetches.count()
    assert I.ingest_failure_log(fetches).count() == assessed.where("NOT valid").count()


def test_quarantine_and_accepted_add_up(spark, landed):
    _, fetches = landed
    flat = I.flatten_assessed(I.assess_fetches(fetches))
    accepted, refused = I.check_snapshots(flat)
    assert accepted.count() + refused.count() == flat.count()
    for r in refused.collect():
        assert r.reasons == sorted(set(r.reasons)) and set(r.reasons) <= set(I.REASON_CODES)


def test_ingest_is_idempotent(spark, landed):
    d, fetches = landed
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = I.seed_station_table(spark, d, root)
    before = spark.read.parquet(paths.station_table).count()
    first = I.ingest(spark, fetches, paths)
    n = first.count()
    keys = first.select("city", "station_id", "timestamp")
    assert keys.distinct().count() == n
    assert spark.read.parquet(paths.station_table).count() == before + n
    logged = spark.read.json(paths.failure_log).count()
    quarantined = spark.read.parquet(paths.quarantine).count()
    summarised = spark.read.parquet(paths.summary).count()
    assert I.ingest(spark, fetches, paths).count() == 0
    assert spark.read.parquet(paths.station_table).count() == before + n
    assert logged == I.ingest_failure_log(fetches).count()
    assert (spark.read.json(paths.failure_log).count(), spark.read.parquet(paths.quarantine).count(),
            spark.read.parquet(paths.summary).count()) == (logged, quarantined, summarised)
    stored = tables.read_station_table(spark, d).select("city", "station_id", "timestamp")
    assert keys.join(stored, ["city", "station_id", "timestamp"]).count() == 0


# --------------------------------------------------------------------------- hand-built payloads

# The feed documents below are made up for the tests; some are broken on purpose
# (truncated JSON, wrong types, missing fields).
NOW = dt.datetime(2024, 1, 5, 9, 0, tzinfo=dt.timezone.utc)


def station(**over):
    base = {"id": "s1", "name": "Main St", "latitude": 50.1, "longitude": 8.6,
            "timestamp": "2024-01-05T08:00:00Z", "free_bikes": 3, "empty_slots": 4}
    base.update(over)
    return {k: v for k, v in base.items() if v is not MISSING}


def body(stations, vehicles=None, **over):
    net = {"id": "net-a", "name": "Net A", "href": "/v2/networks/net-a", "company": "Co",
           "location": {"city": "Alpha", "country": "DE", "latitude": 50.0, "longitude": 8.0},
           "stations": stations}
    if vehicles is not None:
        net["vehicles"] = vehicles
    net.update(over)
    return json.dumps({"network": net})


def fetch_frame(spark, bodies, status=200):
    rows = [(i, NOW, f"net-{i}", 0, i, NOW, status, None, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_FETCHES)


@pytest.mark.parametrize("doc,valid", [
    (body([station(free_bikes=None)]), False),
    (body([station(free_bikes=MISSING)]), False),
    (body([station(free_bikes=1.7)]), False),
    (body([station(extra={"uid": 12})]), False),
    (body([station()], vehicles=[{"latitude": 1.0, "longitude": 2.0, "timestamp": "t"}]), False),
    (body([station(free_bikes="5")]), True),
    (body([station()], company=["A", "B"]), True),
    (body([station(name=MISSING)]), False),
    (body([]), True),
    ('{"network": {"id": "x"', False),
    ('{"error": "network not found"}', False),
])
def test_payload_rules(spark, doc, valid):
    got = I.validate_feed_payloads(fetch_frame(spark, [doc])).first()
    assert got.valid is valid and (got.error is None) is valid


def test_failed_fetch_keeps_its_error(spark):
    rows = [(1, NOW, "net-a", 0, 0, NOW, None, "ReadTimeout: read timed out", None)]
    got = I.validate_feed_payloads(spark.createDataFrame(rows, schemas.FEED_FETCHES)).first()
    assert (got.valid, got.error) == (False, "ReadTimeout: read timed out")


def test_empty_slots_and_capacity(spark):
    stations = [station(id=f"s{i}", extra={"slots": v}) for i, v in enumerate([12, "12", 0, "n/a", "12.0"])]
    stations += [station(id="s5"), station(id="s6", empty_slots=None), station(id="s7", empty_slots=MISSING)]
    flat = {r.station_id: r for r in I.flatten_feed_stations(fetch_frame(spark, [body(stations)])).collect()}
    assert [flat[f"s{i}"].slots for i in range(6)] == [12, 12, 0, 7, 7, 7]
    assert flat["s6"].empty_slots == 0 and flat["s7"].empty_slots == 0


def test_timestamp_repair(spark):
    texts = ["2024-01-05T08:00:00+00:00Z", "2024-01-05T08:00:00Z", "2024-01-05T10:00:00+02:00Z",
             "2024-01-05T08:00:00-03:00Z"]
    stations = [station(id=f"s{i}", timestamp=t) for i, t in enumerate(texts)]
    flat = {r.station_id: r.timestamp for r in I.flatten_feed_stations(fetch_frame(spark, [body(stations)])).collect()}
    eight = dt.datetime(2024, 1, 5, 8, 0)
    assert [flat[f"s{i}"] for i in range(4)] == [eight, eight, eight, None]
    refused = I.quarantine_snapshots(fetch_frame(spark, [body(stations)])).collect()
    assert [(r.station_id, r.reasons) for r in refused] == [("s3", ["bad_timestamp"])]


def test_canonical_extra(spark):
    stations = [station(id="s0"), station(id="s1", extra={}),
                station(id="s2", extra={"payment-terminal": True, "other": 1})]
    flat = {r.station_id: r.extra for r in I.flatten_feed_stations(fetch_frame(spark, [body(stations)])).collect()}
    assert flat["s0"] is None
    assert json.loads(flat["s1"]) == {k: None for k in I.P.EXTRA_KEYS}
    two = json.loads(flat["s2"])
    assert set(two) == set(I.P.EXTRA_KEYS) and two["payment_terminal"] is True


def test_long_texts_are_quarantined(spark):
    loc = {"city": "C" * 101, "country": "DE", "latitude": 1.0, "longitude": 2.0}
    docs = [body([station(name="N" * 256)]), body([station()], location=loc)]
    refused = sorted(r.reasons for r in I.quarantine_snapshots(fetch_frame(spark, docs)).collect())
    assert refused == [["long_city"], ["long_name"]]


def test_first_write_wins_and_cities_stay_apart(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    paths = I.IngestPaths.under(root)
    I.append_stations(spark.createDataFrame([], schemas.STATION_TABLE), paths.station_table)
    docs = [body([station(free_bikes=3)]), body([station(free_bikes=9)]),
            body([station()], location={"city": "Beta", "country": "DE", "latitude": 1.0, "longitude": 2.0})]
    appended = I.ingest(spark, fetch_frame(spark, docs), paths).collect()
    got = sorted((r.city, r.free_bikes) for r in appended)
    assert got == [("Alpha", 3), ("Beta", 3)]
    assert os.path.isdir(paths.failure_log) and os.path.isdir(paths.summary)


def test_select_networks(spark):
    fetches = tables.read_feed_fetches(spark, dataset("sf0.01"))
    ids = [r.network for r in fetches.select("network").distinct().limit(3).collect()]
    a = I.select_networks(fetches, ids[:2])
    assert a.count() == fetches.where(fetches.network.isin(ids[:2])).count()
    assert I.select_networks(fetches, []).count() == 0
    both = I.select_networks(I.select_networks(fetches, ids), ids[1:])
    assert both.count() == I.select_networks(fetches, ids[1:]).count()


# --------------------------------------------------------------------------- documents and catalogs

def _text(v):
    return v if isinstance(v, str) else None


def test_parse_documents_matches_the_rules(spark, landed):
    _, fetches = landed
    got = {r.fetch_id: tuple(r) for r in I.parse_feed_documents(fetches).collect()}
    for r in fetches.dropDuplicates(["fetch_id"]).collect():
        try:
            doc = json.loads(r.body) if r.body is not None else None
        except ValueError:
            doc = None
        net = doc.get("network") if isinstance(doc, dict) else None
        if not isinstance(net, dict):
            assert got[r.fetch_id][1:] == (False,) + (None,) * 10
            continue
        loc = net.get("location") if isinstance(net.get("location"), dict) else {}
        comp = net.get("company")
        companies = [comp] if isinstance(comp, str) else comp if isinstance(comp, list) else None
        st = net.get("stations")
        veh = net.get("vehicles", MISSING)
        n_veh = 0 if veh is MISSING or veh is None else (len(veh) if isinstance(veh, list) else None)
        eb = net.get("ebikes")
        want = (r.fetch_id, True, _text(net.get("id")), _text(net.get("name")), _text(loc.get("city")),
                _text(loc.get("country")), companies, float(loc["latitude"]) if "latitude" in loc else None,
                float(loc["longitude"]) if "longitude" in loc else None, eb if isinstance(eb, bool) else None,
                len(st) if isinstance(st, list) else None, n_veh)
        assert got[r.fetch_id] == want


def catalog_entries_by_rule(body):
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    nets = doc.get("networks") if isinstance(doc, dict) else None
    if not isinstance(nets, list):
        return None
    out = []
    for n in nets:
        if not isinstance(n, dict):
            return None
        loc = n.get("location")
        comp = n.get("company", MISSING)
        ok = (isinstance(n.get("id"), str) and isinstance(n.get("name"), str) and isinstance(n.get("href"), str)
              and (isinstance(comp, str) or (isinstance(comp, list) and all(isinstance(c, str) for c in comp)))
              and isinstance(loc, dict) and isinstance(loc.get("city"), str) and isinstance(loc.get("country"), str)
              and is_num(loc.get("latitude", MISSING)) and is_num(loc.get("longitude", MISSING))
              and opt(n.get("gbfs_href", MISSING), lambda x: isinstance(x, str))
              and opt(n.get("ebikes", MISSING), lambda x: isinstance(x, bool)))
        if not ok:
            return None
        out.append(n)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_catalog_flattening_and_changes(spark, scale):
    catalogs = tables.read_network_catalog(spark, dataset(scale))
    rows = sorted(catalogs.collect(), key=lambda r: (r.fetched_at, r.catalog_id))
    want, valid_docs = [], []
    for r in rows:
        entries = catalog_entries_by_rule(r.body)
        if entries is None:
            continue
        valid_docs.append((r.catalog_id, {e["id"] for e in entries}))
        for pos, e in enumerate(entries):
            comp = e["company"]
            want.append((r.catalog_id, pos, e["id"], e["name"], e["href"], [comp] if isinstance(comp, str) else comp,
                         e["location"]["city"], e["location"]["country"], float(e["location"]["latitude"]),
                         float(e["location"]["longitude"]), e.get("gbfs_href"), e.get("ebikes")))
    got = sorted((tuple(r) for r in I.flatten_catalogs(catalogs).collect()), key=repr)
    assert got == sorted(want, key=repr)
    changes = set()
    for (_, before), (cid, after) in zip(valid_docs, valid_docs[1:]):
        changes |= {(cid, n, "added") for n in after - before} | {(cid, n, "removed") for n in before - after}
    assert {tuple(r) for r in I.catalog_changes(catalogs).collect()} == changes


def test_fetch_health_and_run_summary(spark, landed):
    _, fetches = landed
    valid = {r.fetch_id: r.valid for r in I.validate_feed_payloads(fetches).collect()}
    health = {}
    for r in fetches.dropDuplicates(["fetch_id"]).collect():
        k = (r.network, r.run_at.date())
        h = health.setdefault(k, [0, 0, 0, 0, 0, 0.0])
        h[0] += 1
        h[1] += r.http_status is None
        h[2] += r.http_status is not None and r.http_status != 200
        h[3] += r.http_status == 200 and not valid[r.fetch_id]
        h[4] += valid[r.fetch_id]
        h[5] += (r.fetched_at - r.run_at).total_seconds()
    got = {(r.network, r.day): r for r in I.network_fetch_health(fetches).collect()}
    assert set(got) == set(health)
    for k, (n, t, e, inv, ok, delay) in health.items():
        g = got[k]
        assert (g.fetches, g.timeouts, g.http_errors, g.invalid, g.ok) == (n, t, e, inv, ok)
        assert g.success_rate == pytest.approx(ok / n) and g.avg_delay_seconds == pytest.approx(delay / n)
    summary = {r.run_at: r for r in I.ingest_run_summary(fetches).collect()}
    flat = I.flatten_assessed(I.assess_fetches(fetches))
    _, refused = I.check_snapshots(flat)
    for run, s in summary.items():
        run_rows = [r for r in fetches.collect() if r.run_at == run]
        ids = [r.fetch_id for r in run_rows]
        assert s.networks_ok == sum(valid[i] for i in ids)
        assert s.networks_failed == sum(not valid[i] for i in ids)
        assert s.stations == flat.where(flat.run_at == run).count()
        assert s.rows_quarantined == refused.where(refused.run_at == run).count()


def test_first_ingest_creates_the_station_table(spark):
    paths = I.IngestPaths.under(tempfile.mkdtemp(prefix="ingest-"))
    appended = I.ingest(spark, fetch_frame(spark, [body([station()])]), paths).count()
    assert appended == 1 and spark.read.parquet(paths.station_table).count() == 1


def test_a_run_in_two_calls_gives_one_summary(spark, landed):
    _, fetches = landed
    whole, parts = (I.IngestPaths.under(tempfile.mkdtemp(prefix="ingest-")) for _ in range(2))
    I.ingest(spark, fetches, whole)
    for part in (fetches.where("fetch_id % 2 = 0"), fetches.where("fetch_id % 3 > 0"), fetches):
        I.ingest(spark, part, parts)
    summaries = [sorted(map(tuple, I.read_run_summary(spark, p.summary).select("run_at", *I.SUMMARY_COUNTS).collect())) for p in (whole, parts)]
    want = I.ingest_run_summary(fetches).select("run_at", *I.SUMMARY_COUNTS).collect()
    assert summaries[0] == summaries[1] == sorted(map(tuple, want))


def test_an_append_reads_only_the_dates_of_its_batch(spark, landed):
    d, fetches = landed
    paths = I.seed_station_table(spark, d, tempfile.mkdtemp(prefix="ingest-"))
    accepted, _ = I.check_snapshots(I.flatten_assessed(I.assess_fetches(fetches)))
    day = accepted.where("timestamp >= '2024-03-28'")
    stored = I.on_dates_of(I.read_stations(spark, paths.station_table), day)
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "PartitionFilters: []" not in plan
    assert {r.event_date for r in stored.select("event_date").distinct().collect()} == {r[0] for r in day.selectExpr("date(timestamp)").distinct().collect()}
