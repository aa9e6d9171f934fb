"""Plain SQL statements of what the weekly reports compute, for DuckDB.

They restate each report naively (direct ``contains`` joins, exact
quantiles, row-by-row unpivots) over views named like the raw tables, so a
test can compare the Spark plan with an independent formulation.  Each
constant is one complete statement.
"""

from __future__ import annotations

from plantload.config import BUCKET_COLUMNS, LEVEL_DESCRIPTIONS, PlanConfig

_CFG = PlanConfig()


def _r2(x: str) -> str:
    return f"CAST(printf('%.2f', {x}) AS DOUBLE)"


def _cell(c: str) -> str:
    t = f"replace(regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), ',', '.')"
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({t} AS DOUBLE) ELSE 0.0 END"
    )


def _routes() -> str:
    rates = {line: (p, s) for line, p, s in _CFG.weekly_line_rates}
    rows = ", ".join(
        f"('{r}', '{line}', {rates[line][0]}, {rates[line][1]})"
        for line, routings in _CFG.weekly_lines
        for r in routings
    )
    return f"(VALUES {rows}) AS rt(routing, line, proto_rate, serie_rate)"


_W = [c for c in BUCKET_COLUMNS[1:]]
_FORECAST_SUM = " + ".join(f"{c}_" for c in _W)
_TOTAL = " + ".join(BUCKET_COLUMNS)
_MONDAY = _CFG.week0.isoformat()

PRELUDE = f"""
WITH
ob_cur AS (
  SELECT DISTINCT ON (row_id, snapshot_at) * FROM order_book
  WHERE snapshot_at = (SELECT max(snapshot_at) FROM order_book)
),
ob_plant AS (SELECT * FROM ob_cur WHERE contains(lower(plant), lower('{_CFG.plant_pattern}'))),
cells AS (
  SELECT *, {", ".join(f"{_cell(c)} AS {c}_" for c in BUCKET_COLUMNS)} FROM ob_plant
),
demand AS (
  SELECT row_id, material, sold_to, ship_to, sales_type,
    coalesce(sales_type IN ('AM Prototype Order', 'AM Free Prototype'), false) AS is_proto,
    CASE WHEN contains(routing, 'LAS1') THEN 'LAS1.' ELSE routing END AS routing,
    length, width, thickness,
    CASE WHEN coalesce(contains(lower(sales_type), 'hire work') AND ({_FORECAST_SUM}) = 0, false)
         THEN 0.0 ELSE backlog_ END AS backlog,
    {", ".join(f"{c}_ AS {c}" for c in _W)},
    stock_free
  FROM cells
),
hist AS (
  SELECT run_id, articles, clients, CASE WHEN proto IN (0, 1) THEN proto END AS proto,
    thickness, width, length, station,
    CASE WHEN isnan(rate_tph) THEN NULL ELSE rate_tph END AS rate_tph,
    run_date, day_fraction, tonnes, hours
  FROM run_history
),
capped AS (SELECT * FROM hist WHERE NOT coalesce(station = 'LAS1' AND rate_tph > 0.75, false)),
thr AS (
  SELECT station, quantile_cont(rate_tph, 0.9) AS threshold FROM capped
  WHERE station <> 'LAS1' AND rate_tph IS NOT NULL GROUP BY station
),
trimmed AS (
  SELECT c.*, t.threshold FROM capped c LEFT JOIN thr t USING (station)
  WHERE NOT coalesce(c.rate_tph > t.threshold, false)
),
firsts AS (
  SELECT DISTINCT ON (material) material, row_id, sold_to, is_proto, routing, length, width, thickness
  FROM demand WHERE material IS NOT NULL ORDER BY material, row_id
),
keys AS (
  SELECT *, CASE WHEN length(sold_to) > 0 THEN sold_to END AS client,
    CASE WHEN is_proto THEN 1 ELSE 0 END AS kp FROM firsts
),
m0 AS (
  SELECT k.material, count(*) AS n, count(h.rate_tph) AS nr, avg(h.rate_tph) AS a,
    list(DISTINCT h.run_id ORDER BY h.run_id) AS ids
  FROM keys k JOIN trimmed h ON contains(h.articles, CAST(k.material AS VARCHAR)) GROUP BY 1
),
m1 AS (
  SELECT k.material, count(*) AS n, count(h.rate_tph) AS nr, avg(h.rate_tph) AS a,
    list(DISTINCT h.run_id ORDER BY h.run_id) AS ids
  FROM keys k JOIN trimmed h ON h.proto = k.kp AND contains(h.clients, k.client)
    AND {_r2("h.thickness")} = {_r2("k.length")} AND {_r2("h.width")} = {_r2("k.width")}
    AND {_r2("h.length")} = {_r2("k.thickness")}
  GROUP BY 1
),
m2 AS (
  SELECT k.material, count(*) AS n, count(h.rate_tph) AS nr, avg(h.rate_tph) AS a,
    list(DISTINCT h.run_id ORDER BY h.run_id) AS ids
  FROM keys k JOIN trimmed h ON h.proto = k.kp AND contains(h.clients, k.client)
    AND {_r2("h.thickness")} = {_r2("k.thickness")}
  GROUP BY 1
),
m3 AS (
  SELECT k.material, count(*) AS n, count(h.rate_tph) AS nr, avg(h.rate_tph) AS a,
    list(DISTINCT h.run_id ORDER BY h.run_id) AS ids
  FROM keys k JOIN trimmed h ON h.proto = k.kp AND contains(h.clients, k.client)
  GROUP BY 1
),
m4 AS (
  SELECT k.material, CASE WHEN k.is_proto THEN rt.proto_rate ELSE rt.serie_rate END AS rate,
    'Average of line ' || k.routing || ' for ' || CASE WHEN k.is_proto THEN 'proto' ELSE 'serie' END
      || ' articles in abaque' AS note
  FROM keys k JOIN {_routes()} ON k.routing = rt.routing
),
cascade AS (
  SELECT k.material,
    CASE WHEN m0.n > 0 THEN 0 WHEN m1.n > 0 THEN 1 WHEN m2.n > 0 THEN 2 WHEN m3.n > 0 THEN 3
         WHEN m4.rate IS NOT NULL THEN 4 ELSE -1 END AS level,
    CASE WHEN m0.n > 0 THEN CASE WHEN m0.nr = m0.n THEN {_r2("m0.a")} END
         WHEN m1.n > 0 THEN CASE WHEN m1.nr = m1.n THEN {_r2("m1.a")} END
         WHEN m2.n > 0 THEN CASE WHEN m2.nr = m2.n THEN {_r2("m2.a")} END
         WHEN m3.n > 0 THEN CASE WHEN m3.nr = m3.n THEN {_r2("m3.a")} END
         ELSE {_r2("m4.rate")} END AS rate_tph,
    CASE WHEN m0.n > 0 THEN m0.ids WHEN m1.n > 0 THEN m1.ids WHEN m2.n > 0 THEN m2.ids
         WHEN m3.n > 0 THEN m3.ids ELSE [] END AS run_ids,
    CASE WHEN coalesce(m0.n, 0) = 0 AND coalesce(m1.n, 0) = 0 AND coalesce(m2.n, 0) = 0
         AND coalesce(m3.n, 0) = 0 THEN m4.note END AS note
  FROM keys k LEFT JOIN m0 USING (material) LEFT JOIN m1 USING (material)
    LEFT JOIN m2 USING (material) LEFT JOIN m3 USING (material) LEFT JOIN m4 USING (material)
),
rated AS (SELECT d.*, c.rate_tph FROM demand d LEFT JOIN cascade c USING (material)),
kept AS (
  SELECT * FROM rated WHERE rate_tph IS NOT NULL AND rate_tph <> 0 AND ({_TOTAL}) <> 0
),
lined AS (
  SELECT k.*, coalesce(rt.line, k.routing) AS line FROM kept k LEFT JOIN {_routes()} ON k.routing = rt.routing
),
unpivoted AS (
  {" UNION ALL ".join(
      f"SELECT row_id, material, line, is_proto, {b} AS bucket, {c} AS tonnes, rate_tph, sold_to, ship_to, "
      f"length, width, thickness, stock_free FROM lined"
      for b, c in zip(range(-1, 9), BUCKET_COLUMNS))}
),
processed AS (
  SELECT *, {_r2("tonnes / rate_tph / 7.5")} AS shifts FROM unpivoted
)
"""

MATCH_CASCADE = PRELUDE + """
SELECT material, level, rate_tph, run_ids, note FROM cascade
"""

PROJECT_PROCESSED = PRELUDE + """
SELECT row_id, material, line, is_proto, bucket, tonnes, shifts FROM processed
"""

LOAD_SUMMARY = PRELUDE + """
SELECT line, is_proto, bucket, sum(tonnes) AS tonnes, sum(shifts) AS shifts
FROM processed WHERE line IS NOT NULL GROUP BY ALL
"""

GROSS_LOAD_BY_LINE = LOAD_SUMMARY

TRIM_PERCENTILE = PRELUDE + """
SELECT run_id, station, rate_tph, threshold FROM trimmed
"""

_WEEK_BUCKET = (
    "CASE WHEN date_diff('day', DATE '{m}', {c}) % 7 = 0 AND date_diff('day', DATE '{m}', {c}) BETWEEN 0 AND 56 "
    "THEN CAST(date_diff('day', DATE '{m}', {c}) / 7 AS INTEGER) END"
)


def _bucket(c: str) -> str:
    return _WEEK_BUCKET.format(m=_MONDAY, c=c)


_L = ["l_m1"] + [f"l{k}" for k in range(8)]
_T = ["t_m1"] + [f"t{k}" for k in range(8)]
_FOLD = ",\n    ".join(
    f"CASE WHEN {_L[i]} - {_T[i]} > 0 THEN {_L[i]} - {_T[i]} ELSE {_L[i]} END AS l{i}"
    for i in range(9)
)
_T_PIVOT = ", ".join(
    f"coalesce(max(CASE WHEN bucket = {b} THEN t END), 0) AS {name}" for b, name in zip(range(-1, 8), _T)
)
_LEFT_OF = "CASE bucket " + " ".join(f"WHEN {b} THEN {name}" for b, name in zip(range(-1, 9), _L + ["l8"])) + " END"

NETTING = PRELUDE + f""",
produced AS (SELECT material, sum(net_kg) / 1000.0 AS p FROM output_log GROUP BY 1),
totals AS (SELECT material, bucket, sum(tonnes) AS t FROM processed GROUP BY 1, 2),
tw AS (SELECT material, {_T_PIVOT} FROM totals GROUP BY 1),
folds AS (
  SELECT tw.*, coalesce(pr.p, 0.0) AS l_m1,
    {_FOLD}
  FROM tw LEFT JOIN produced pr USING (material)
),
detail AS (SELECT * FROM processed WHERE NOT (tonnes = 0 AND shifts = 0)),
shared AS (
  SELECT d.*,
    CASE WHEN d.tonnes = 0 THEN 0.0 ELSE greatest({_r2("(" + _LEFT_OF.replace("bucket", "d.bucket").replace("THEN ", "THEN f.") + ") / d.tonnes")}, 0.0) END AS share
  FROM detail d LEFT JOIN folds f USING (material)
),
sharedp AS (SELECT *, least(100.0, greatest(0.0, share * 100.0)) AS pct FROM shared),
ov AS (
  SELECT DISTINCT ON (row_id, bucket) row_id, bucket, coalesce(active, true) AS active
  FROM row_overrides ORDER BY row_id, bucket, set_at DESC, coalesce(active, true) ASC
),
netted AS (
  SELECT s.*, coalesce(o.active, true) AS active FROM sharedp s LEFT JOIN ov o USING (row_id, bucket)
),
net AS (
  SELECT line, is_proto, bucket,
    sum(CASE WHEN active THEN tonnes * (1 - pct / 100.0) ELSE 0.0 END) AS tonnes,
    sum(CASE WHEN active THEN shifts * (1 - pct / 100.0) ELSE 0.0 END) AS shifts
  FROM netted GROUP BY ALL
),
summary AS (
  SELECT line, is_proto, bucket, sum(tonnes) AS tonnes, sum(shifts) AS shifts
  FROM processed WHERE line IS NOT NULL GROUP BY ALL
),
extra AS (
  SELECT line, is_proto, {_bucket("week_start")} AS bucket, sum(tonnes) AS tonnes,
    sum(CASE WHEN rate_tph > 0 THEN tonnes / rate_tph / 7.5 END) AS shifts,
    count(*) FILTER (WHERE NOT coalesce(rate_tph > 0, false)) AS bad_rate_rows
  FROM extra_tonnes WHERE {_bucket("week_start")} IS NOT NULL GROUP BY ALL
),
laser AS (
  SELECT CASE WHEN week_start IS NULL THEN -1 ELSE {_bucket("week_start")} END AS bucket,
    sum(tonnes) AS tonnes, sum(CASE WHEN rate_tph > 0 THEN tonnes / rate_tph / 7.5 ELSE 0.0 END) AS shifts
  FROM laser_items
  WHERE week_start IS NULL OR {_bucket("week_start")} IS NOT NULL GROUP BY ALL
),
terms AS (
  SELECT n.line, n.is_proto, n.bucket,
    CASE WHEN coalesce(g.tonnes, 0) = 0 THEN 0.0 ELSE n.tonnes END AS t,
    CASE WHEN coalesce(g.shifts, 0) = 0 THEN 0.0 ELSE n.shifts END AS s
  FROM net n LEFT JOIN summary g ON n.line = g.line AND n.is_proto = g.is_proto AND n.bucket = g.bucket
  UNION ALL SELECT line, is_proto, bucket, tonnes, coalesce(shifts, 0.0) FROM extra
  UNION ALL SELECT 'LASS1,', true, bucket, tonnes, shifts FROM laser
),
board AS (
  SELECT line, is_proto, bucket,
    CASE WHEN bucket >= 0 THEN CAST(DATE '{_MONDAY}' + 7 * bucket AS DATE) END AS week_start,
    sum(t) AS tonnes, sum(s) / {_CFG.shift_divisor} AS shifts
  FROM terms GROUP BY line, is_proto, bucket
),
cov AS (
  SELECT line, bucket,
    CASE WHEN coalesce(sum(tonnes) FILTER (WHERE tonnes <> 0), 0) = 0 THEN 0.0
      ELSE {_r2("coalesce(sum(coalesce(stock_free, 0.0)) FILTER (WHERE tonnes <> 0), 0.0) / sum(tonnes) FILTER (WHERE tonnes <> 0) * 100.0")}
    END AS pct
  FROM processed WHERE line IS NOT NULL AND bucket BETWEEN 1 AND 8 GROUP BY ALL
)
"""

PRODUCED_SHARE = NETTING + "SELECT row_id, bucket, share, pct FROM sharedp"
CLAMP_PERCENT = NETTING + "SELECT row_id, bucket, pct FROM sharedp"
NET_LOAD = NETTING + "SELECT line, is_proto, bucket, tonnes, shifts FROM net"
NET_AVG_RATE = NETTING + """
SELECT line, is_proto, bucket,
  CASE WHEN sum(w) = 0 THEN 0.0 ELSE sum(w * rate_tph) / sum(w) END AS avg_rate
FROM (SELECT *, (CASE WHEN active THEN 1.0 ELSE 0.0 END) * (1 - pct / 100.0) AS w FROM netted)
GROUP BY ALL
"""
EXTRA_LOAD = NETTING + "SELECT line, is_proto, bucket, tonnes, shifts, bad_rate_rows FROM extra"
LASER_PROTO_LOAD = NETTING + "SELECT bucket, tonnes, shifts FROM laser"
LOAD_BOARD = NETTING + "SELECT line, is_proto, bucket, week_start, tonnes, shifts FROM board"
LOAD_ROLLUP = NETTING + """
SELECT 'row' AS kind, line, is_proto, bucket, tonnes, shifts FROM board
UNION ALL SELECT 'line', line, NULL, bucket, sum(tonnes), sum(shifts) FROM board GROUP BY line, bucket
UNION ALL SELECT 'total', NULL, NULL, bucket, sum(tonnes), sum(shifts) FROM board GROUP BY bucket
"""
STOCK_COVERAGE = NETTING + f"SELECT line, bucket, pct, pct < {_CFG.coverage_threshold} AS low FROM cov"
STOCK_COVERAGE_OVERALL = NETTING + f"""
SELECT bucket, {_r2("CAST(sum(CAST(pct AS DECIMAL(30, 10))) AS DOUBLE) / nullif(count(*) - 1, 0)")} AS pct,
  coalesce({_r2("CAST(sum(CAST(pct AS DECIMAL(30, 10))) AS DOUBLE) / nullif(count(*) - 1, 0)")} < {_CFG.coverage_threshold}, false) AS low,
  {_r2("CAST(sum(CAST(pct AS DECIMAL(30, 10))) AS DOUBLE) / count(*)")} AS mean_pct
FROM cov GROUP BY bucket
"""
ORDER_DETAILS = NETTING + """
SELECT row_id, bucket,
  CAST(row_number() OVER (PARTITION BY line, is_proto, bucket ORDER BY share DESC, row_id) AS INTEGER) AS position
FROM sharedp
"""
RATE_EXTREMES = NETTING + """
SELECT row_id, bucket,
  CASE WHEN rate_tph = max(rate_tph) OVER g THEN 'fastest'
       WHEN rate_tph = min(rate_tph) OVER g THEN 'slowest' END AS mark
FROM detail WINDOW g AS (PARTITION BY line, is_proto, bucket)
"""
PRODUCED_BY_ARTICLE = NETTING + """
SELECT m.material, coalesce(sum(o.net_kg) / 1000.0, 0.0) AS produced_t
FROM (SELECT DISTINCT material FROM demand WHERE material IS NOT NULL) m
LEFT JOIN output_log o USING (material) GROUP BY m.material
"""
MATCH_LEVEL_COUNTS = PRELUDE + """
SELECT lv.level, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows
FROM (VALUES (0), (1), (2), (3), (4), (-1)) lv(level)
LEFT JOIN (
  SELECT coalesce(c.level, -1) AS level, count(*) AS rows
  FROM demand d LEFT JOIN cascade c USING (material) GROUP BY 1
) c USING (level)
"""
TONNES_TO_SHIFTS = PRELUDE + f""",
rd AS (SELECT d.*, c.rate_tph FROM demand d LEFT JOIN cascade c USING (material))
{" UNION ALL ".join(
    f"SELECT row_id, {b} AS bucket, {c} AS tonnes, rate_tph, "
    f"CASE WHEN rate_tph <> 0 THEN {_r2(f'{c} / rate_tph / 7.5')} END AS shifts FROM rd"
    for b, c in zip(range(-1, 9), BUCKET_COLUMNS))}
"""
MATCH_ARTICLE = PRELUDE + f"""
SELECT material, CASE WHEN nr = n THEN {_r2("a")} END AS rate_tph, ids AS run_ids FROM m0
"""
MATCH_CLIENT_DIMS = MATCH_ARTICLE.replace("FROM m0", "FROM m1")
MATCH_CLIENT_THICKNESS = MATCH_ARTICLE.replace("FROM m0", "FROM m2")
MATCH_CLIENT = MATCH_ARTICLE.replace("FROM m0", "FROM m3")
CLEAN_DEMAND = PRELUDE + "SELECT * FROM demand"
DETAIL_ROWS = PRELUDE + """
SELECT row_id, bucket, material, line, is_proto, tonnes, shifts, sold_to, ship_to, true AS active
FROM processed WHERE NOT (tonnes = 0 AND shifts = 0)
"""
UNMATCHED_DEMAND_REPORT = PRELUDE + f"""
SELECT d.material, coalesce(c.level, -1) AS level, count(*) AS rows, sum({_TOTAL}) AS tonnes, any_value(f.routing) AS routing
FROM demand d LEFT JOIN cascade c USING (material) LEFT JOIN firsts f USING (material)
WHERE c.rate_tph IS NULL OR c.rate_tph = 0
GROUP BY d.material, coalesce(c.level, -1)
"""
LINE_RATE_CALIBRATION = PRELUDE + f"""
SELECT station, proto, {_r2("avg(rate_tph)")} AS rate_tph, count(*) AS runs
FROM trimmed WHERE station IS NOT NULL AND proto IN (0, 1) GROUP BY ALL
"""
FILTER_PLANT = f"""
SELECT row_id, snapshot_at, plant FROM order_book
WHERE contains(lower(plant), lower('{_CFG.plant_pattern}'))
"""
COERCE_BUCKETS = f"""
SELECT DISTINCT ON (row_id, snapshot_at) row_id, snapshot_at,
  {", ".join(f"{_cell(c)} AS {c}" for c in BUCKET_COLUMNS)}
FROM order_book
"""
CAP_LASER_RATE = PRELUDE + """
SELECT run_id, station, rate_tph FROM capped
"""
NORMALIZE_ROUTING = PRELUDE + """
SELECT row_id, routing AS routing_raw,
  CASE WHEN contains(routing, 'LAS1') THEN 'LAS1.' ELSE routing END AS routing
FROM ob_cur
"""
FLAG_PROTO_SALES_TYPE = PRELUDE + """
SELECT row_id, sales_type,
  coalesce(sales_type IN ('AM Prototype Order', 'AM Free Prototype'), false) AS is_proto
FROM ob_cur
"""
FIRST_ROW_PER_ARTICLE = PRELUDE + """
SELECT material, row_id, sold_to, is_proto, routing, length, width, thickness FROM firsts
"""
MAP_ROUTING_TO_LINE = PRELUDE + f"""
SELECT DISTINCT d.routing, coalesce(rt.line, d.routing) AS line
FROM demand d LEFT JOIN {_routes()} ON rt.routing = d.routing
WHERE d.routing IS NOT NULL
"""
DROP_ZERO_DEMAND = PRELUDE + f"""
SELECT row_id, total FROM (SELECT row_id, {_TOTAL} AS total FROM demand) WHERE total <> 0
"""
DROP_UNRATED_ROWS = PRELUDE + """
SELECT d.row_id FROM demand d JOIN cascade c USING (material)
WHERE c.rate_tph IS NOT NULL AND c.rate_tph <> 0
"""
ZERO_FALSE_BACKLOG = PRELUDE + f""",
cur_cells AS (SELECT row_id, sales_type, {", ".join(f"{_cell(c)} AS {c}_" for c in BUCKET_COLUMNS)} FROM ob_cur),
hits AS (
  SELECT row_id, backlog_,
    coalesce(contains(lower(sales_type), 'hire work') AND ({_FORECAST_SUM}) = 0, false) AS hit
  FROM cur_cells
)
SELECT row_id, backlog_ AS backlog_before, CASE WHEN hit THEN 0.0 ELSE backlog_ END AS backlog_after, hit
FROM hits
"""
SCAN_PRODUCTION = "SELECT material, net_kg FROM output_log"

_PLAIN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _dim(i: int) -> str:
    t = _trimmed(f"string_split(replace(format, ' mm', ''), 'x')[{i}]")
    return f"CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN {_r2(f'CAST({t} AS DOUBLE)')} ELSE 0.0 END"


_MARKER_IS_PROTO = (
    "NOT coalesce(proto_marker IS NULL OR proto_marker = '' OR contains(proto_marker, 'nan') "
    "OR proto_marker IN ('Nan', 'NaN', 'NAN'), true)"
)
_ARTICLE = _trimmed("article")
_MATERIAL = f"CASE WHEN regexp_full_match({_ARTICLE}, {_PLAIN}) THEN TRY_CAST(trunc(CAST({_ARTICLE} AS DOUBLE)) AS BIGINT) END"
_FRACTION_TEXT = f"replace({_trimmed('day_fraction')}, ',', '.')"
_FRACTION = f"CASE WHEN regexp_full_match({_FRACTION_TEXT}, {_PLAIN}) THEN CAST({_FRACTION_TEXT} AS DOUBLE) END"

FLAG_PROTO_PRESENCE = f"SELECT row_id, proto_marker, {_MARKER_IS_PROTO} AS is_proto FROM work_orders"
PARSE_DIMENSIONS = f"""
SELECT row_id, format, {_dim(1)} AS thickness, {_dim(2)} AS length, {_dim(3)} AS width FROM work_orders
"""
FORMAT_NUMBER_EU = """
SELECT row_id, coalesce(translate(format('{:,.2f}', weight_t), ',.', '.,'), '0') AS weight_text FROM work_orders
"""
VALIDATE_MATCH_KEYS = f"""
SELECT row_id, {_MATERIAL} AS material, ({_MATERIAL}) IS NOT NULL AS key_ok,
  {_dim(1)} AS thickness, {_dim(2)} AS length, {_dim(3)} AS width
FROM work_orders
"""
ADAPT_WORK_ORDERS = f"""
SELECT row_id, line AS routing, article AS article_text, client, {_MARKER_IS_PROTO} AS is_proto,
  {_dim(1)} AS thickness, {_dim(2)} AS length, {_dim(3)} AS width
FROM work_orders
"""
SCAN_HISTORY = f"""
SELECT run_id, articles, clients, CASE WHEN proto IN (0, 1) THEN proto END AS proto,
  thickness, width, length, station, CASE WHEN isnan(rate_tph) THEN NULL ELSE rate_tph END AS rate_tph,
  run_date, {_FRACTION} AS day_fraction, tonnes, hours
FROM run_history
"""
RUN_TIMESTAMP = f"""
WITH t AS (
  SELECT run_id,
    date_trunc('second', run_date + to_microseconds(CAST(round(({_FRACTION}) * 86400000000) AS BIGINT))) AS run_time
  FROM run_history
)
SELECT run_id, run_time, strftime(run_time, '%d/%m/%Y %H:%M:%S') AS run_text FROM t
"""
SCAN_DEMAND = f"""
SELECT row_id, snapshot_at AS export_time, material, plant, sold_to, ship_to, sales_type, routing,
  length, width, thickness, {", ".join(f"{_cell(c)} AS {c}" for c in BUCKET_COLUMNS)}, stock_free
FROM order_book
"""


def _daily_routes() -> str:
    rows = ", ".join(
        f"('{r}', {p}, {s})" for routings, p, s in _CFG.daily_routing_rates for r in routings
    )
    return f"(VALUES {rows}) AS rt(routing, proto_rate, serie_rate)"


def _level_stats(name: str, cond: str) -> str:
    return f"""{name} AS (
  SELECT k.line, k.material, count(*) AS n, count(h.rate_tph) AS nr, avg(h.rate_tph) AS a,
    list(DISTINCT h.run_id ORDER BY h.run_id) AS ids
  FROM keys k JOIN hist h ON {cond} GROUP BY 1, 2
)"""


_CLIENT = "h.proto = k.kp AND contains(h.clients, k.cl)"
DAILY_PRELUDE = f"""
WITH
hist AS (
  SELECT run_id, articles, clients, CASE WHEN proto IN (0, 1) THEN proto END AS proto,
    thickness, width, length, CASE WHEN isnan(rate_tph) THEN NULL ELSE rate_tph END AS rate_tph
  FROM run_history
),
wo AS (
  SELECT row_id, line, order_no, weight_t, client, {_MATERIAL} AS material, {_MARKER_IS_PROTO} AS is_proto,
    {_dim(1)} AS thickness, {_dim(2)} AS length, {_dim(3)} AS width
  FROM work_orders
),
firsts AS (
  SELECT DISTINCT ON (line, material) line, material, row_id, client, is_proto, thickness, length, width
  FROM wo WHERE material IS NOT NULL ORDER BY line, material, row_id
),
keys AS (
  SELECT *, CASE WHEN length(client) > 0 THEN client END AS cl, CASE WHEN is_proto THEN 1 ELSE 0 END AS kp
  FROM firsts
),
{_level_stats("m0", "contains(h.articles, CAST(k.material AS VARCHAR))")},
{_level_stats("m1", _CLIENT + f" AND {_r2('h.thickness')} = k.length AND {_r2('h.width')} = k.width AND {_r2('h.length')} = k.thickness")},
{_level_stats("m2", _CLIENT + f" AND {_r2('h.thickness')} = k.thickness")},
{_level_stats("m3", _CLIENT)},
m4 AS (
  SELECT k.line, k.material, CASE WHEN k.is_proto THEN rt.proto_rate ELSE rt.serie_rate END AS rate
  FROM keys k JOIN {_daily_routes()} ON k.line = rt.routing
),
cascade AS (
  SELECT k.line, k.material,
    CASE WHEN m0.n > 0 THEN 0 WHEN m1.n > 0 THEN 1 WHEN m2.n > 0 THEN 2 WHEN m3.n > 0 THEN 3
         WHEN m4.rate IS NOT NULL THEN 4 ELSE -1 END AS level,
    CASE WHEN m0.n > 0 THEN CASE WHEN m0.nr = m0.n THEN {_r2("m0.a")} END
         WHEN m1.n > 0 THEN CASE WHEN m1.nr = m1.n THEN {_r2("m1.a")} END
         WHEN m2.n > 0 THEN CASE WHEN m2.nr = m2.n THEN {_r2("m2.a")} END
         WHEN m3.n > 0 THEN CASE WHEN m3.nr = m3.n THEN {_r2("m3.a")} END
         ELSE {_r2("m4.rate")} END AS rate_tph,
    CASE WHEN m0.n > 0 THEN m0.ids WHEN m1.n > 0 THEN m1.ids WHEN m2.n > 0 THEN m2.ids
         WHEN m3.n > 0 THEN m3.ids ELSE [] END AS run_ids
  FROM keys k LEFT JOIN m0 USING (line, material) LEFT JOIN m1 USING (line, material)
    LEFT JOIN m2 USING (line, material) LEFT JOIN m3 USING (line, material) LEFT JOIN m4 USING (line, material)
),
orders AS (
  SELECT w.row_id, w.line, w.order_no, w.weight_t, w.material,
    CASE WHEN w.material IS NULL THEN -1 ELSE coalesce(c.level, -1) END AS level,
    CASE WHEN w.material IS NOT NULL THEN c.rate_tph END AS rate_tph,
    CASE WHEN w.material IS NOT NULL THEN coalesce(c.run_ids, []) ELSE [] END AS run_ids
  FROM wo w LEFT JOIN cascade c USING (line, material)
)
"""
MATCH_WORK_ORDERS = DAILY_PRELUDE + "SELECT row_id, line, material, level, rate_tph, run_ids FROM orders"
_HOURS = f"CASE WHEN rate_tph <> 0 THEN {_r2('weight_t / rate_tph')} END"
WORK_ORDER_HOURS = DAILY_PRELUDE + f"SELECT row_id, rate_tph, {_HOURS} AS hours FROM orders"
DAILY_WORK_ORDER_RATES = DAILY_PRELUDE + f"""
SELECT row_id, line, order_no, material, level, rate_tph, {_HOURS} AS hours FROM orders
"""
MATCH_LINE_DEFAULT = PRELUDE + "SELECT material, rate AS rate_tph, note FROM m4"


LINE_RATE_CACHES = DAILY_PRELUDE + f"""
SELECT c.line, c.material,
  CAST(c.material AS VARCHAR) || ':' || CASE WHEN rate_tph IS NULL THEN '-1' ELSE printf('%.2f', rate_tph) END || ':'
  || CASE WHEN level = 4 THEN 'Average of line ' || c.line || ' for ' || CASE WHEN is_proto THEN 'proto' ELSE 'serie' END || ' articles in abaque'
          ELSE '[' || array_to_string(run_ids, ', ') || ']' END
  || ':' || CAST(level AS VARCHAR) AS text
FROM cascade c JOIN keys USING (line, material)
"""


def _is_junk(c: str) -> str:
    t = f"replace(regexp_replace(CAST({c} AS VARCHAR), '^\\s+|\\s+$', '', 'g'), ',', '.')"
    return f"CASE WHEN regexp_full_match({t}, {_PLAIN}) THEN 0 ELSE 1 END"


CLEANING_AUDIT = PRELUDE + f"""
SELECT CAST(count_if(hit) AS BIGINT) AS hire_work_zeroed,
  CAST(count_if(CASE WHEN hit THEN 0.0 ELSE backlog_ END > 0) AS BIGINT) AS backlog_rows,
  CAST(sum({" + ".join(_is_junk(c) for c in BUCKET_COLUMNS)}) AS BIGINT) AS junk_cells
FROM (
  SELECT *, coalesce(contains(lower(sales_type), 'hire work') AND ({_FORECAST_SUM}) = 0, false) AS hit FROM cells
)
"""


def _descriptions() -> str:
    cases = " ".join(f"WHEN {lv} THEN '{text.replace(chr(39), chr(39) * 2)}'" for lv, text in LEVEL_DESCRIPTIONS)
    return f"CASE c.level WHEN 4 THEN 'Moyenne ligne ' || rt.line {cases} END"


MATCH_PROVENANCE = PRELUDE + f"""
SELECT c.material,
  CASE WHEN c.level = -1 THEN 'None#-1'
       WHEN c.level = 4 THEN c.note || '#4'
       ELSE '[' || array_to_string(c.run_ids, ', ') || ']#' || CAST(c.level AS VARCHAR) END AS tag,
  CAST(len(c.run_ids) AS INTEGER) AS runs,
  {_descriptions()} AS description
FROM cascade c LEFT JOIN firsts f USING (material) LEFT JOIN {_routes()} ON rt.routing = f.routing
"""
RATE_CACHE_REBUILD = MATCH_CASCADE
PROCESSED_SNAPSHOT = PROJECT_PROCESSED
ROLL_PLAN_FORWARD = f"""
SELECT line, week_start, CAST(datediff('day', DATE '{_MONDAY}', week_start) / 7 AS INTEGER) AS bucket, shifts
FROM planned_shifts
WHERE datediff('day', DATE '{_MONDAY}', week_start) BETWEEN 0 AND 56
  AND datediff('day', DATE '{_MONDAY}', week_start) % 7 = 0
"""
MONTHLY_FORECAST = f"""
WITH days AS (
  SELECT w.week_start, w.total, unnest(generate_series(w.week_start, w.week_start + INTERVAL 4 DAY, INTERVAL 1 DAY)) AS day
  FROM weekly_totals w
  WHERE datediff('day', DATE '{_MONDAY}', w.week_start) IN (0, 7, 14, 21, 28, 35, 42, 49)
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month_start,
  CAST(sum(CAST(total * 0.2 AS DECIMAL(30, 10))) AS DOUBLE) AS tonnes
FROM days GROUP BY 1
"""
_CAPACITY = _CFG.shifts_per_day * _CFG.hours_per_shift
WORK_ORDERS_FINISHED_TODAY = DAILY_PRELUDE + f""",
hrs AS (SELECT row_id, line, weight_t, {_HOURS} AS hours FROM orders),
queue AS (
  SELECT *, sum(coalesce(hours, 0)) OVER (PARTITION BY line ORDER BY row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ends_after
  FROM hrs
),
flags AS (SELECT *, coalesce(hours IS NOT NULL AND ends_after <= {_CAPACITY} + 1e-9, false) AS done FROM queue)
SELECT line, count(*) AS open_orders, count_if(done) AS finished_orders,
  coalesce(sum(CASE WHEN done THEN weight_t END), 0.0) AS finished_tonnes,
  coalesce(sum(CASE WHEN done THEN hours END), 0.0) AS finished_hours,
  count_if(hours IS NULL) AS orders_without_hours, CAST({_CAPACITY} AS DOUBLE) AS capacity_hours
FROM flags GROUP BY line
"""
CACHE_LINE_FIELDS = f"""
WITH
cl_t AS (SELECT line_no, text, {_trimmed("text")} AS x FROM rate_cache_lines),
cl_f AS (
  SELECT line_no, text, regexp_full_match(x, '([^:]*):([^:]*):(.*):([^:]*)') AS ok,
    regexp_extract(x, '^([^:]*):([^:]*):(.*):([^:]*)$', 1) AS fm,
    regexp_extract(x, '^([^:]*):([^:]*):(.*):([^:]*)$', 2) AS fr,
    regexp_extract(x, '^([^:]*):([^:]*):(.*):([^:]*)$', 3) AS fd,
    regexp_extract(x, '^([^:]*):([^:]*):(.*):([^:]*)$', 4) AS fl
  FROM cl_t
),
cl_p AS (
  SELECT *,
    CASE WHEN regexp_full_match(fm, '[+-]?[0-9]+') THEN TRY_CAST(fm AS BIGINT) END AS material,
    CASE WHEN regexp_full_match(fr, {_PLAIN}) THEN TRY_CAST(fr AS DOUBLE) END AS rate,
    CASE WHEN regexp_full_match(fl, '[+-]?[0-9]+') THEN TRY_CAST(fl AS INTEGER) END AS level,
    starts_with(fd, '[') OR ends_with(fd, ']') AS is_list
  FROM cl_f
),
cl_v AS (
  SELECT *, coalesce(ok AND material IS NOT NULL AND rate IS NOT NULL AND level BETWEEN -1 AND 4
    AND CASE WHEN is_list THEN regexp_full_match(fd, '\\[([0-9]+(, [0-9]+)*)?\\]')
             ELSE NOT contains(fd, '[') AND NOT contains(fd, ']') END, false) AS valid
  FROM cl_p
)
"""
REJECTED_CACHE_LINES = CACHE_LINE_FIELDS + "SELECT line_no, text FROM cl_v WHERE NOT valid"
RATE_CACHE_IMPORT = CACHE_LINE_FIELDS + """
SELECT material, CASE WHEN rate <> -1 THEN rate END AS rate_tph,
  CASE WHEN is_list AND fd <> '[]' THEN list_transform(string_split(fd[2:-2], ', '), lambda s: CAST(s AS BIGINT))
       ELSE CAST([] AS BIGINT[]) END AS run_ids,
  CASE WHEN NOT is_list THEN fd END AS note, level
FROM (SELECT DISTINCT ON (material) * FROM cl_v WHERE valid ORDER BY material, line_no DESC)
"""
_CACHE_ROWS = RATE_CACHE_IMPORT.replace(CACHE_LINE_FIELDS, "")
_WITH_CACHE = PRELUDE + ",\n" + CACHE_LINE_FIELDS.replace("\nWITH\n", "", 1) + f""",
cache AS ({_CACHE_ROWS})
"""
MATCH_CACHED = _WITH_CACHE + """
SELECT m.material, CASE WHEN c.material IS NOT NULL THEN c.level ELSE k.level END AS level,
  CASE WHEN c.material IS NOT NULL THEN c.rate_tph ELSE k.rate_tph END AS rate_tph,
  CASE WHEN c.material IS NOT NULL THEN c.run_ids ELSE k.run_ids END AS run_ids,
  CASE WHEN c.material IS NOT NULL THEN c.note ELSE k.note END AS note,
  c.material IS NOT NULL AS from_cache
FROM (SELECT DISTINCT material FROM demand WHERE material IS NOT NULL) m
LEFT JOIN cache c USING (material) LEFT JOIN cascade k USING (material)
"""
RATE_CACHE_MERGE = _WITH_CACHE + """
SELECT material, level, rate_tph, run_ids, note FROM cache
UNION ALL
SELECT k.material, k.level, k.rate_tph, k.run_ids, k.note FROM cascade k
WHERE k.material IN (SELECT material FROM demand) AND k.material NOT IN (SELECT material FROM cache)
"""
RATE_CACHE_EXPORT = CACHE_LINE_FIELDS + f""",
cache AS ({_CACHE_ROWS})
SELECT material,
  CAST(material AS VARCHAR) || ':' || CASE WHEN rate_tph IS NULL THEN '-1' ELSE printf('%.2f', rate_tph) END || ':'
  || CASE WHEN len(run_ids) > 0 OR note IS NULL THEN '[' || array_to_string(run_ids, ', ') || ']' ELSE note END
  || ':' || CAST(level AS VARCHAR) AS text
FROM cache
"""
_RATED = "rated AS (SELECT d.*, c.rate_tph FROM demand d LEFT JOIN cascade c USING (material))"
_RATED_FROM_CACHE = CACHE_LINE_FIELDS.replace("\nWITH\n", "", 1) + f""",
cache AS ({_CACHE_ROWS}),
cached AS (
  SELECT m.material, CASE WHEN c.material IS NOT NULL THEN c.rate_tph ELSE k.rate_tph END AS rate_tph
  FROM (SELECT DISTINCT material FROM demand WHERE material IS NOT NULL) m
  LEFT JOIN cache c USING (material) LEFT JOIN cascade k USING (material)
),
rated AS (SELECT d.*, c.rate_tph FROM demand d LEFT JOIN cached c USING (material))"""
WEEKLY_LOAD_REFRESH = LOAD_BOARD.replace(_RATED, _RATED_FROM_CACHE)
WEEKLY_REPORT_FROM_SNAPSHOT = WEEKLY_LOAD_REFRESH
_BOARD_SELECT = "SELECT line, is_proto, bucket, week_start, tonnes, shifts FROM board"
PUBLISH_REPORT = LOAD_BOARD.replace(
    _BOARD_SELECT,
    f"SELECT DATE '{_CFG.as_of.isoformat()}' AS as_of, (SELECT max(snapshot_at) FROM order_book) AS export_time, "
    "line, is_proto, bucket, tonnes, shifts FROM board",
)
DAILY_RATES_WITH_SAVED_CACHE = DAILY_PRELUDE + "," + CACHE_LINE_FIELDS.replace("\nWITH\n", "", 1) + f""",
cache AS ({_CACHE_ROWS}),
rated AS (
  SELECT o.row_id, o.line, o.order_no, o.weight_t, o.material, c.material IS NOT NULL AS from_cache,
    CASE WHEN c.material IS NOT NULL THEN c.level ELSE o.level END AS level,
    CASE WHEN c.material IS NOT NULL THEN c.rate_tph ELSE o.rate_tph END AS rate_tph
  FROM orders o LEFT JOIN cache c ON o.line = 'R1' AND o.material = c.material
)
SELECT row_id, line, order_no, material, level, rate_tph, {_HOURS} AS hours, from_cache FROM rated
"""
