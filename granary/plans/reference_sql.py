"""Reference SQL (DuckDB dialect) stating what the named queries return.

Each constant is one complete query over the input tables registered as views
under their own names.  Tests run them in DuckDB and compare with the Spark
queries.  Queries whose result depends on model fits or random draws have no
entry here; they are checked by invariants instead.
"""

from __future__ import annotations

# Leading/trailing white space of any kind (RE2 syntax).
_STRIP = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _finite(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT isnan({x}::DOUBLE) AND NOT isinf({x}::DOUBLE))"


_PANEL_COLS = (
    "state, district, year, month, commodity, allocation, offtake, hh_count, fraud_type, is_fraud, "
    "price_index, rainfall, transport_cost, storage_loss, ingested_at"
)
_MODEL_INPUTS = [
    "allocation", "offtake", "leakage_pct", "offtake_pct", "per_hh_offtake",
    "price_index", "rainfall", "transport_cost", "storage_loss", "hh_count", "month",
]
_FEATURES = _MODEL_INPUTS[:9]
_CLEAN_COLS = (
    "state, district, year, month, commodity, allocation, offtake, hh_count, fraud_type, is_fraud, "
    "price_index, rainfall, transport_cost, storage_loss, leakage_pct, offtake_pct, per_hh_offtake, over_withdrawal"
)

_TRIMMED = f"trimmed AS (SELECT * REPLACE ({_strip('state')} AS state) FROM distribution_panel)"

_CURRENT = f"""{_TRIMMED},
current AS (
  SELECT {_PANEL_COLS} FROM (
    SELECT *, row_number() OVER (
      PARTITION BY state, district, month, commodity
      ORDER BY ingested_at DESC, year DESC, allocation DESC, offtake DESC, hh_count DESC, fraud_type DESC,
               is_fraud DESC, price_index DESC, rainfall DESC, transport_cost DESC, storage_loss DESC) AS rn
    FROM trimmed) WHERE rn = 1)"""

_MEASURED = f"""{_CURRENT},
measured AS (
  SELECT *,
    round_even(CASE WHEN allocation <> 0 THEN (allocation - offtake) / allocation END * 100.0, 2) AS leakage_pct,
    round_even(CASE WHEN allocation <> 0 THEN offtake / allocation END * 100.0, 2) AS offtake_pct,
    round_even(CASE WHEN hh_count <> 0 THEN offtake / hh_count::DOUBLE END * 1000.0, 4) AS per_hh_offtake,
    CASE WHEN allocation IS NOT NULL AND offtake IS NOT NULL AND NOT isnan(allocation) AND NOT isnan(offtake)
              AND offtake > allocation THEN 1 ELSE 0 END AS over_withdrawal
  FROM current)"""

_CLEAN = f"""{_MEASURED},
clean AS (SELECT {_CLEAN_COLS} FROM measured WHERE {' AND '.join(_finite(c) for c in _MODEL_INPUTS)})"""

_SD = ", ".join(f"stddev_samp({c}::DOUBLE) AS sd{i}" for i, c in enumerate(_FEATURES))
_X = ", ".join(
    f"CASE WHEN coalesce(sd{i}, 0) = 0 THEN 0.0 ELSE {c}::DOUBLE / sd{i} END AS x{i}" for i, c in enumerate(_FEATURES)
)
_C = ", ".join(f"avg(x{i}) AS c{i}" for i in range(9))
_DIST = " + ".join(f"(s.x{i} - m.c{i}) * (s.x{i} - m.c{i})" for i in range(9))

_SCORES = f"""{_CLEAN},
sds AS (SELECT {_SD} FROM clean),
scaled AS (SELECT clean.*, {_X} FROM clean, sds),
centres AS (SELECT commodity, {_C} FROM scaled GROUP BY commodity),
scored AS (SELECT s.*, sqrt({_DIST}) AS score FROM scaled s JOIN centres m USING (commodity)),
ranked AS (SELECT score, row_number() OVER (ORDER BY score) AS pos, count(*) OVER () AS n FROM scored),
threshold AS (SELECT max(score) AS t FROM ranked WHERE pos = (95 * n + 99) // 100),
scores AS (
  SELECT s.*, CASE WHEN s.score > t.t THEN 1 ELSE 0 END AS is_anomaly
  FROM scored s LEFT JOIN threshold t ON TRUE)"""

_REGIONS = "regions AS (SELECT DISTINCT properties.NAME_1 AS region FROM region_features WHERE properties.NAME_1 IS NOT NULL)"

# ---------------------------------------------------------------- panel

CURRENT_PANEL = f"WITH {_CURRENT} SELECT * FROM current"

CLEAN_PANEL = f"WITH {_CLEAN} SELECT * FROM clean"

PANEL_MEASURES = f"""WITH {_MEASURED}
SELECT state, district, month, commodity, leakage_pct, offtake_pct, per_hh_offtake, over_withdrawal FROM measured"""

DEMAND_MEASURES = f"""WITH {_CLEAN}
SELECT state, district, month, commodity, leakage_pct / 100.0 AS leakage_ratio,
       CASE WHEN hh_count <> 0 THEN offtake / hh_count::DOUBLE END AS demand_pressure
FROM clean"""

_REASON = "\n".join(
    f"    WHEN NOT {_finite(c)} THEN struct_pack(reason := '{c}', problem := CASE WHEN {c} IS NULL THEN 'null' "
    f"WHEN isnan({c}::DOUBLE) THEN 'nan' ELSE 'infinite' END)"
    for c in _MODEL_INPUTS
)
QUARANTINE_PANEL_ROWS = f"""WITH {_MEASURED},
q AS (SELECT *, CASE
{_REASON}
  END AS q FROM measured)
SELECT state, district, month, commodity, q.reason AS reason, q.problem AS problem FROM q WHERE q IS NOT NULL"""

MONTH_SPLIT = f"""WITH {_CLEAN}
SELECT state, district, month, commodity, CASE WHEN month <= 80 THEN 'train' ELSE 'test' END AS part FROM clean"""

STATE_MONTH_TOTALS = f"""WITH {_CURRENT}
SELECT state, month,
  sum(CASE WHEN {_finite('allocation')} THEN allocation::DECIMAL(38, 6) END)::DOUBLE AS allocation,
  sum(CASE WHEN {_finite('offtake')} THEN offtake::DECIMAL(38, 6) END)::DOUBLE AS offtake,
  count(*) AS rows,
  count(*) FILTER (WHERE {_finite('allocation')} AND {_finite('offtake')}) AS valid_rows
FROM current GROUP BY state, month"""

LABEL_MIX_BY_STATE = f"""WITH {_CURRENT},
g AS (SELECT state, fraud_type, count(*) AS rows FROM current GROUP BY state, fraud_type)
SELECT state, fraud_type, rows, rows / sum(rows) OVER (PARTITION BY state) AS share FROM g"""

OVER_WITHDRAWAL_BY_STATE = f"""WITH {_CLEAN}
SELECT state, commodity, count(*) AS rows, sum(over_withdrawal)::BIGINT AS over_rows,
  sum(over_withdrawal) / count(*) AS over_share,
  count(*) FILTER (WHERE fraud_type = 'over_withdrawal') AS planted_over
FROM clean GROUP BY state, commodity"""

LEAKAGE_BY_STATE_YEAR = f"""WITH {_CLEAN},
g AS (SELECT state, year, commodity, sum(allocation::DECIMAL(38, 6))::DOUBLE AS allocation,
        sum(offtake::DECIMAL(38, 6))::DOUBLE AS offtake,
        count(DISTINCT district) AS districts, count(DISTINCT month) AS months
      FROM clean GROUP BY state, year, commodity)
SELECT state, year, commodity, allocation, offtake,
  round_even(CASE WHEN allocation <> 0 THEN (allocation - offtake) / allocation END * 100.0, 2) AS leakage_pct,
  districts, months
FROM g"""

DISTRICT_MONTH_COVERAGE = f"""WITH {_CURRENT}
SELECT state, district, commodity, min(month) AS first_month, max(month) AS last_month,
  count(DISTINCT month) AS months, max(month) - min(month) + 1 - count(DISTINCT month) AS missing
FROM current GROUP BY state, district, commodity"""

PANEL_HISTORY = f"""WITH {_TRIMMED}, landed AS (SELECT DISTINCT {_PANEL_COLS} FROM trimmed)
SELECT {_PANEL_COLS}, (row_number() OVER w)::INTEGER AS version, lead(ingested_at) OVER w AS valid_to
FROM landed WINDOW w AS (PARTITION BY state, district, month, commodity ORDER BY ingested_at)"""

OVER_WITHDRAWAL_RUNS = f"""WITH {_CLEAN},
over AS (SELECT *, month - row_number() OVER (PARTITION BY state, district, commodity ORDER BY month) AS island
         FROM clean WHERE over_withdrawal = 1)
SELECT state, district, commodity, min(month) AS first_month, max(month) AS last_month,
       (max(month) - min(month) + 1)::INTEGER AS months, sum(offtake - allocation) AS excess
FROM over GROUP BY state, district, commodity, island"""

_INPUT_VALUES = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {c}::DOUBLE AS x, month <= 80 AS early FROM clean" for c in _MODEL_INPUTS if c != "month"
)
MODEL_INPUT_DRIFT = f"""WITH {_CLEAN}, v AS ({_INPUT_VALUES}),
shares AS (SELECT feature, x, early,
    count(*) FILTER (early) OVER upto / nullif(count(*) FILTER (early) OVER whole, 0) AS early_share,
    count(*) FILTER (NOT early) OVER upto / nullif(count(*) FILTER (NOT early) OVER whole, 0) AS later_share
  FROM v WINDOW upto AS (PARTITION BY feature ORDER BY x), whole AS (PARTITION BY feature))
SELECT feature, avg(x) FILTER (early) AS train_mean, avg(x) FILTER (NOT early) AS later_mean,
       max(abs(early_share - later_share)) AS drift
FROM shares GROUP BY feature"""

_DELAY = (
    "(epoch_us(ingested_at) - epoch_us(make_timestamp((2019 + month // 12)::BIGINT, (month % 12 + 1)::BIGINT, 1, 0, 0, 0)))"
    " / 86400000000.0"
)
LATE_ARRIVALS = f"""WITH {_TRIMMED},
d AS (SELECT state, month, {_DELAY} AS delay_days FROM trimmed)
SELECT state, month, count(*) AS late_rows, max(delay_days) AS max_delay_days
FROM d WHERE delay_days > 15 GROUP BY state, month"""

YEAR_MONTH_MISMATCH = """SELECT state, district, month, commodity, year, (2019 + floor((month - 1) / 12))::INTEGER AS expected_year
FROM distribution_panel
WHERE year IS NULL OR month IS NULL OR month < 1 OR month > 180 OR year <> 2019 + floor((month - 1) / 12)"""

DISTRICT_CODE_CLASHES = f"""WITH {_TRIMMED}
SELECT district, list_sort(list(DISTINCT state)) AS states, count(*) AS rows
FROM trimmed GROUP BY district HAVING count(DISTINCT state) >= 2"""

PANEL_REPEAT_REPORT = f"""WITH {_TRIMMED},
versions AS (SELECT state, district, month, commodity, count(*) AS n FROM trimmed GROUP BY ALL_COLUMNS_PLACEHOLDER),
grains AS (SELECT state, district, month, commodity, sum(n) AS rows, count(*) AS versions
           FROM versions GROUP BY state, district, month, commodity)
SELECT state, sum(rows)::BIGINT AS rows, count(*) AS grains, (sum(rows) - sum(versions))::BIGINT AS exact_repeats,
  count(*) FILTER (WHERE versions >= 2) AS resent_grains
FROM grains GROUP BY state""".replace("ALL_COLUMNS_PLACEHOLDER", _PANEL_COLS)

_PROFILE_PARTS = []
for _name, _kind in [
    ("state", "text"), ("district", "text"), ("year", "int"), ("month", "int"), ("commodity", "text"),
    ("allocation", "float"), ("offtake", "float"), ("hh_count", "int"), ("fraud_type", "text"), ("is_fraud", "int"),
    ("price_index", "float"), ("rainfall", "float"), ("transport_cost", "float"), ("storage_loss", "float"),
    ("ingested_at", "time"),
]:
    _nan = f"count(*) FILTER (WHERE isnan({_name}))" if _kind == "float" else "0"
    _inf = f"count(*) FILTER (WHERE isinf({_name}))" if _kind == "float" else "0"
    _zero = f"count(*) FILTER (WHERE {_name} = 0)" if _kind in ("float", "int") else "0"
    _PROFILE_PARTS.append(
        f"SELECT '{_name}' AS \"column\", count(*) AS rows, count(*) FILTER (WHERE {_name} IS NULL) AS nulls, "
        f"{_nan}::BIGINT AS nans, {_inf}::BIGINT AS infinites, {_zero}::BIGINT AS zeros, "
        f"count(DISTINCT {_name}) AS \"distinct\" FROM distribution_panel"
    )
PANEL_COLUMN_PROFILE = "\nUNION ALL\n".join(_PROFILE_PARTS)

INGEST_PANEL = f"""SELECT {_PANEL_COLS} FROM distribution_panel
WHERE district IS NOT NULL AND month IS NOT NULL AND commodity IS NOT NULL AND ingested_at IS NOT NULL
  AND month BETWEEN 1 AND 180 AND year = 2019 + floor((month - 1) / 12)"""

STREAM_OVER_WITHDRAWAL_ALERTS = f"""WITH {_TRIMMED}
SELECT DISTINCT ON ({_PANEL_COLS}) state, district, month, commodity, allocation, offtake, ingested_at
FROM trimmed
WHERE allocation IS NOT NULL AND offtake IS NOT NULL AND NOT isnan(allocation) AND NOT isnan(offtake)
  AND offtake > allocation"""

# ---------------------------------------------------------------- regions

REGION_NAMES = f"WITH {_REGIONS} SELECT region FROM regions"

_CANONICAL = f"""raw AS (SELECT state AS raw, count(*) AS rows FROM distribution_panel GROUP BY state),
canonical AS (
  SELECT r.raw, coalesce(a.canonical, {_strip('r.raw')}) AS canonical, r.rows
  FROM raw r LEFT JOIN state_aliases a ON a.alias = {_strip('r.raw')})"""

CANONICAL_STATE_NAMES = f"WITH {_CANONICAL} SELECT raw, canonical, rows FROM canonical"

UNMATCHED_REGIONS = f"""WITH {_CANONICAL}, {_REGIONS}
SELECT canonical AS state, sum(rows)::BIGINT AS rows FROM canonical
WHERE canonical NOT IN (SELECT region FROM regions) GROUP BY canonical"""

KNOWN_REGION_ROWS = f"""WITH {_TRIMMED}, {_REGIONS},
named AS (SELECT coalesce(a.canonical, t.state) AS state, t.district, t.month, t.commodity, t.offtake, t.ingested_at
          FROM trimmed t LEFT JOIN state_aliases a ON a.alias = t.state)
SELECT * FROM named WHERE state IN (SELECT region FROM regions)"""

# ---------------------------------------------------------------- scores and reports

FEATURE_SCALE_FACTORS = f"""WITH {_CLEAN}, sds AS (SELECT {_SD} FROM clean)
SELECT * FROM (VALUES {', '.join(f"({i}, '{c}')" for i, c in enumerate(_FEATURES))}) AS f(position, feature),
  LATERAL (SELECT CASE position {' '.join(f'WHEN {i} THEN sd{i}' for i in range(9))} END AS stddev FROM sds)"""

REFERENCE_SCORES = f"WITH {_SCORES} SELECT state, district, month, commodity, score, is_anomaly FROM scores"

RISK_KPIS = f"""WITH {_SCORES}
SELECT count(*) AS records, coalesce(sum(is_anomaly), 0)::BIGINT AS anomalies, round_even(avg(score), 2) AS avg_risk
FROM scores"""

RISK_KPIS_BY_STATE = f"""WITH {_SCORES}
SELECT state, count(*) AS records, sum(is_anomaly)::BIGINT AS anomalies, round_even(avg(score), 2) AS avg_risk
FROM scores GROUP BY state"""

STATE_LIST = f"""WITH {_CLEAN}, s AS (SELECT DISTINCT state FROM clean WHERE state IS NOT NULL)
SELECT state, row_number() OVER (ORDER BY state COLLATE "binary")::INTEGER AS position FROM s"""

ANOMALIES_BY_STATE = f"""WITH {_SCORES}, g AS (SELECT state, sum(is_anomaly)::BIGINT AS anomalies FROM scores GROUP BY state)
SELECT state, anomalies, row_number() OVER (ORDER BY anomalies DESC, state COLLATE "binary")::INTEGER AS rank FROM g"""

DISTRICT_RISK = f"""WITH {_SCORES}
SELECT state, district, avg(score) AS mean_score, count(*) AS rows, sum(is_anomaly)::BIGINT AS anomalies
FROM scores GROUP BY state, district"""

TOP_RISK_DISTRICTS = f"""WITH {_SCORES},
d AS (SELECT state, district, avg(score) AS mean_score, count(*) AS rows FROM scores GROUP BY state, district)
SELECT row_number() OVER (ORDER BY mean_score DESC, state COLLATE "binary", district COLLATE "binary")::INTEGER AS rank,
  state, district, mean_score, rows
FROM d ORDER BY rank LIMIT 10"""

TOP_ANOMALIES = f"""WITH {_SCORES}
SELECT row_number() OVER (ORDER BY score DESC, state COLLATE "binary", district COLLATE "binary", month,
                                   commodity COLLATE "binary")::INTEGER AS rank,
  state, district, month, commodity, score, is_anomaly
FROM scores ORDER BY rank LIMIT 20"""

STATE_RISK_MAP = f"""WITH {_SCORES}, {_REGIONS},
named AS (SELECT coalesce(a.canonical, s.state) AS state, s.score FROM scores s LEFT JOIN state_aliases a ON a.alias = s.state)
SELECT state, avg(score) AS mean_score, count(*) AS rows FROM named
WHERE state IN (SELECT region FROM regions) GROUP BY state"""

FLAG_LABEL_AGREEMENT = f"""WITH {_SCORES}
SELECT fraud_type, count(*) AS rows, sum(is_anomaly)::BIGINT AS flagged, sum(is_anomaly) / count(*) AS flagged_share
FROM scores GROUP BY fraud_type"""

GROUP_MEAN_FORECAST_RMSE = f"""WITH {_CLEAN},
means AS (SELECT state, commodity, avg(offtake) AS prediction FROM clean WHERE month <= 80 GROUP BY state, commodity),
test AS (SELECT c.offtake, m.prediction FROM clean c JOIN means m USING (state, commodity) WHERE c.month > 80)
SELECT sqrt(avg((offtake - prediction) * (offtake - prediction))) AS rmse, count(*) AS rows FROM test"""

_NEAREST = " , ".join(
    f"{{'d2': {' + '.join(f'(s.x{i} - c{j}.c{i}) * (s.x{i} - c{j}.c{i})' for i in range(9))}, 'id': {j}}}"
    for j in range(6)
)
_COMMODITY_LIST = ["Rice", "Wheat", "Sugar", "Dal", "Kerosene", "Edible Oil"]
_GIVEN = ",\n".join(
    f"c{j} AS (SELECT * FROM centres WHERE commodity = '{c}')" for j, c in enumerate(_COMMODITY_LIST)
)
ASSIGN_GIVEN_CENTRES = f"""WITH {_CLEAN},
sds AS (SELECT {_SD} FROM clean),
scaled AS (SELECT clean.*, {_X} FROM clean, sds),
centres AS (SELECT commodity, {_C} FROM scaled GROUP BY commodity),
{_GIVEN},
near AS (SELECT s.state, s.district, s.month, s.commodity, list_min([{_NEAREST}]) AS n
         FROM scaled s, c0, c1, c2, c3, c4, c5)
SELECT state, district, month, commodity, n.id::INTEGER AS cluster, sqrt(n.d2) AS distance FROM near"""

_NORM = " + ".join(f"x{i} * x{i}" for i in range(9))
_DOT = " + ".join(f"r.x{i} * g.s{i}" for i in range(9))
COMMODITY_SILHOUETTE = f"""WITH {_CLEAN},
sds AS (SELECT {_SD} FROM clean),
scaled AS (SELECT row_number() OVER () AS rid, commodity AS label, {_X}, ({_NORM.replace('x', 'x')}) AS nrm
           FROM (SELECT clean.*, sds.* FROM clean, sds) z),
scaled2 AS (SELECT rid, label, {', '.join(f'x{i}' for i in range(9))}, {_NORM} AS nrm FROM scaled),
stats AS (SELECT label, count(*) AS n, {', '.join(f'sum(x{i}) AS s{i}' for i in range(9))}, sum({_NORM}) AS q
          FROM scaled2 GROUP BY label),
pairs AS (
  SELECT r.rid, r.label, g.label AS other, g.n,
    CASE WHEN r.label = g.label THEN
      CASE WHEN g.n > 1 THEN (g.n * r.nrm - 2 * ({_DOT}) + g.q) / (g.n - 1) END
    ELSE r.nrm - 2 * ({_DOT}) / g.n + g.q / g.n END AS d
  FROM scaled2 r, stats g),
per_row AS (
  SELECT rid, max(d) FILTER (WHERE label = other) AS a, min(d) FILTER (WHERE label <> other) AS b,
         bool_or(label = other AND n = 1) AS alone
  FROM pairs GROUP BY rid),
s AS (SELECT CASE WHEN alone OR a IS NULL THEN 0.0 WHEN a < b THEN 1 - a / b WHEN a > b THEN b / a - 1 ELSE 0.0 END AS s
      FROM per_row)
SELECT CASE WHEN (SELECT count(*) FROM stats) < 2 THEN 'NaN'::DOUBLE ELSE avg(s) END AS silhouette, count(*) AS rows FROM s"""

# ---------------------------------------------------------------- reports

def _clean_report(table: str, source: str, years: dict[int, str]) -> str:
    cols = []
    for y in (2017, 2018, 2019):
        if y in years:
            p = years[y]
            cols.append(f"TRY_CAST({_strip(f'alloc_{p}')} AS DOUBLE) AS alloc_{y}")
            cols.append(f"TRY_CAST({_strip(f'offtake_{p}')} AS DOUBLE) AS off_{y}")
        else:
            cols.append(f"NULL::DOUBLE AS alloc_{y}")
            cols.append(f"NULL::DOUBLE AS off_{y}")
    return (
        f"SELECT '{source}' AS source, sl_no, state, {', '.join(cols)} FROM {table} "
        f"WHERE state IS NOT NULL AND NOT contains(lower(state), 'total')"
    )


_A = _clean_report("state_report_a", "a", {2019: "2019_20"})
_B = _clean_report("state_report_b", "b", {2017: "2017_18", 2018: "2018_19", 2019: "2019_20"})
_SERIAL = "TRY_CAST(sl_no AS BIGINT) NULLS LAST, sl_no NULLS LAST"
_MERGED = f"""ra AS ({_A}), rb AS ({_B}),
stacked AS (SELECT 0 AS rnk, * FROM ra UNION ALL SELECT 1 AS rnk, * FROM rb),
merged AS (SELECT state, source, alloc_2019, off_2019 FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY rnk, {_SERIAL}) AS rn FROM stacked) WHERE rn = 1)"""
_HH = """hh AS (SELECT state, CASE WHEN NOT isnan(est_rural) AND NOT isnan(est_urban) THEN est_rural + est_urban END AS hh_total
             FROM household_survey)"""
_HARMONISED = f"""{_MERGED}, {_HH},
long AS (SELECT state, 2019 AS year, alloc_2019 AS allocation, off_2019 AS offtake FROM merged
         WHERE alloc_2019 > 0 AND NOT isnan(alloc_2019) AND off_2019 > 0 AND NOT isnan(off_2019)),
harmonised AS (
  SELECT l.state, l.year, l.allocation, l.offtake, coalesce(h.hh_total, 50000.0) AS hh_total,
         h.hh_total IS NULL AS defaulted
  FROM long l LEFT JOIN hh h ON h.state = l.state)"""

CLEAN_STATE_REPORT = f"{_A} UNION ALL {_B}"

PARSE_STATE_REPORT = f"""SELECT sl_no, state, {', '.join(
    f"TRY_CAST({_strip(c)} AS DOUBLE) AS {c}" for c in [
        'alloc_2019_20', 'offtake_2019_20', 'offtake_pct_2019_20', 'alloc_2020_21', 'offtake_2020_21',
        'offtake_pct_2020_21', 'alloc_2021_22_to_dec', 'offtake_2021_22_to_dec', 'offtake_pct_2021_22_to_dec'])}
FROM state_report_a"""

MERGE_REPORT_SOURCES = f"WITH {_MERGED} SELECT * FROM merged"

UNPIVOT_REPORT = f"""WITH rb AS ({_B})
SELECT state, y.year, y.allocation, y.offtake FROM rb,
  LATERAL (VALUES (2017, alloc_2017, off_2017), (2018, alloc_2018, off_2018), (2019, alloc_2019, off_2019))
  AS y(year, allocation, offtake)"""

ATTACH_HOUSEHOLDS = f"""WITH {_MERGED}, {_HH}
SELECT m.state, 2019 AS year, m.alloc_2019 AS allocation, m.off_2019 AS offtake,
  coalesce(h.hh_total, 50000.0) AS hh_total, h.state IS NOT NULL AS matched
FROM merged m LEFT JOIN hh h ON h.state = m.state"""

HARMONISE_REPORTS = f"WITH {_HARMONISED} SELECT state, year, allocation, offtake, hh_total FROM harmonised"



def _export(file: str, heading_line: int, columns: dict[str, str]) -> str:
    """A delimited file of report_exports as a table; columns are found by a pattern of their heading."""
    cells = ", ".join(
        f"nullif(cells[list_position(list_transform(heads, lambda h: h LIKE '{heading}'), true)], '') AS {name}" for name, heading in columns.items()
    )
    return f"""(WITH split AS (
    SELECT unnest(string_split(content, chr(13) || chr(10))) AS line, generate_subscripts(string_split(content, chr(13) || chr(10)), 1) AS at_line
    FROM report_exports WHERE file = '{file}'),
  lines AS (
    SELECT list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1), lambda c: replace(trim(c, '"'), '""', '"')) AS cells, at_line
    FROM split WHERE trim(line) <> ''),
  first AS (SELECT cells AS heads FROM lines WHERE at_line = {heading_line})
  SELECT {cells} FROM lines, first WHERE at_line > {heading_line})"""


def _report_headings(*periods: str) -> dict[str, str]:
    measures = {f"{name}_{p.replace('-', '_')}": f"{p} -%{word}" for p in periods for name, word in (("alloc", "Allocation"), ("offtake", "Offtake"))}
    return {"sl_no": "Sl.%", "state": "%States%", **measures}


# The survey has two columns of each heading, so its cells are counted from the heading of the states.
_SURVEY = _export("household_survey.csv", 4, {"state": "State"}).replace(
    " AS state FROM", " AS state, TRY_CAST(cells[4] AS DOUBLE) AS est_rural, TRY_CAST(cells[5] AS DOUBLE) AS est_urban FROM"
)
HARMONISE_REPORTS_CSV = f"""WITH state_report_a AS {_export("state_report_a.csv", 1, _report_headings("2019-20"))},
state_report_b AS {_export("state_report_b.csv", 1, _report_headings("2017-18", "2018-19", "2019-20"))},
household_survey AS {_SURVEY}
SELECT * FROM ({HARMONISE_REPORTS})"""

HARMONISE_REPORTS_ALL_YEARS = f"""WITH ra AS ({_A}), rb AS ({_B}), {_HH},
la AS (SELECT 0 AS rnk, source, sl_no, state, 2019 AS year, alloc_2019 AS allocation, off_2019 AS offtake FROM ra),
lb AS (SELECT 1 AS rnk, source, sl_no, state, y.year, y.allocation, y.offtake FROM rb,
       LATERAL (VALUES (2017, alloc_2017, off_2017), (2018, alloc_2018, off_2018), (2019, alloc_2019, off_2019))
       AS y(year, allocation, offtake)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY rnk, {_SERIAL}) AS rn
           FROM (SELECT * FROM la UNION ALL SELECT * FROM lb)) WHERE rn = 1),
long AS (SELECT * FROM firsts WHERE allocation > 0 AND NOT isnan(allocation) AND offtake > 0 AND NOT isnan(offtake))
SELECT l.state, l.year, l.source, l.allocation, l.offtake, coalesce(h.hh_total, 50000.0) AS hh_total
FROM long l LEFT JOIN hh h ON h.state = l.state"""

MISSING_HOUSEHOLD_STATES = f"""WITH {_HARMONISED},
missing AS (SELECT DISTINCT state FROM harmonised WHERE defaulted)
SELECT m.state, min(h.state COLLATE "binary") AS near_match
FROM missing m LEFT JOIN household_survey h
  ON h.state IS NOT NULL AND lower({_strip('h.state')}) = lower({_strip('m.state')})
GROUP BY m.state"""

REPORT_DISAGREEMENTS = f"""WITH ra AS ({_A}), rb AS ({_B}),
pairs AS (
  SELECT {_strip('a.state')} AS state, 2019 AS year, 'allocation' AS measure, a.alloc_2019 AS value_a, b.alloc_2019 AS value_b
  FROM ra a JOIN rb b ON lower({_strip('a.state')}) = lower({_strip('b.state')})
  UNION ALL
  SELECT {_strip('a.state')}, 2019, 'offtake', a.off_2019, b.off_2019
  FROM ra a JOIN rb b ON lower({_strip('a.state')}) = lower({_strip('b.state')})),
d AS (SELECT *, CASE WHEN greatest(abs(value_a), abs(value_b)) <> 0
                     THEN abs(value_a - value_b) / greatest(abs(value_a), abs(value_b)) END AS rel_diff
      FROM pairs WHERE value_a IS NOT NULL AND value_b IS NOT NULL)
SELECT * FROM d WHERE rel_diff > 0.01"""

DISAGGREGATE_TOTALS = f"""WITH {_HARMONISED}
SELECT state, year, allocation / 200.0 / 12.0 AS base_alloc, offtake / 200.0 / 12.0 AS base_off,
  (offtake / 200.0 / 12.0) / (allocation / 200.0 / 12.0 + 0.000001) AS efficiency,
  hh_total / 200.0 AS hh, floor(hh_total / 200.0)::BIGINT AS hh_count
FROM harmonised"""

EXPAND_TOTALS_GRID = f"""WITH {_HARMONISED}
SELECT h.state, h.year AS source_year,
  upper(substr(h.state, 1, 3)) || '_D' || CASE WHEN d < 10 THEN '0' || d::VARCHAR ELSE d::VARCHAR END AS district,
  (2019 + (m - 1) // 12)::INTEGER AS year, m::INTEGER AS month, c AS commodity
FROM harmonised h, range(1, 201) AS t1(d), range(1, 181) AS t2(m),
  unnest(['Rice', 'Wheat', 'Sugar', 'Dal', 'Kerosene', 'Edible Oil']) AS t3(c)"""

STATE_NAME_VARIANTS = f"""WITH ra AS ({_A}), rb AS ({_B}),
names AS (
  SELECT DISTINCT state AS spelling, 'state_report_a' AS source FROM ra
  UNION SELECT DISTINCT state, 'state_report_b' FROM rb
  UNION SELECT DISTINCT state, 'household_survey' FROM household_survey WHERE state IS NOT NULL
  UNION SELECT DISTINCT state, 'distribution_panel' FROM distribution_panel WHERE state IS NOT NULL),
spellings AS (SELECT spelling, list_sort(list(DISTINCT source)) AS sources, lower({_strip('spelling')}) AS norm
              FROM names GROUP BY spelling)
SELECT norm, spelling, sources FROM spellings
WHERE norm IN (SELECT norm FROM spellings GROUP BY norm HAVING count(*) >= 2)"""


def all_sql() -> dict[str, str]:
    """Reference SQL by query name."""
    return {
        "panel_history": PANEL_HISTORY,
        "over_withdrawal_runs": OVER_WITHDRAWAL_RUNS,
        "model_input_drift": MODEL_INPUT_DRIFT,
        "harmonise_reports_csv": HARMONISE_REPORTS_CSV,
        "clean_state_report": CLEAN_STATE_REPORT,
        "parse_state_report": PARSE_STATE_REPORT,
        "merge_report_sources": MERGE_REPORT_SOURCES,
        "unpivot_report": UNPIVOT_REPORT,
        "attach_households": ATTACH_HOUSEHOLDS,
        "harmonise_reports": HARMONISE_REPORTS,
        "harmonise_reports_all_years": HARMONISE_REPORTS_ALL_YEARS,
        "missing_household_states": MISSING_HOUSEHOLD_STATES,
        "report_disagreements": REPORT_DISAGREEMENTS,
        "disaggregate_totals": DISAGGREGATE_TOTALS,
        "expand_totals_grid": EXPAND_TOTALS_GRID,
        "state_name_variants": STATE_NAME_VARIANTS,
        "ingest_panel": INGEST_PANEL,
        "stream_ingest_panel": INGEST_PANEL,
        "current_panel": CURRENT_PANEL,
        "stream_current_panel": CURRENT_PANEL,
        "clean_panel": CLEAN_PANEL,
        "export_panel_csv": CLEAN_PANEL,
        "panel_measures": PANEL_MEASURES,
        "demand_measures": DEMAND_MEASURES,
        "quarantine_panel_rows": QUARANTINE_PANEL_ROWS,
        "month_split": MONTH_SPLIT,
        "state_month_totals": STATE_MONTH_TOTALS,
        "stream_state_month_totals": STATE_MONTH_TOTALS,
        "label_mix_by_state": LABEL_MIX_BY_STATE,
        "over_withdrawal_by_state": OVER_WITHDRAWAL_BY_STATE,
        "leakage_by_state_year": LEAKAGE_BY_STATE_YEAR,
        "district_month_coverage": DISTRICT_MONTH_COVERAGE,
        "late_arrivals": LATE_ARRIVALS,
        "stream_late_arrivals": LATE_ARRIVALS,
        "year_month_mismatch": YEAR_MONTH_MISMATCH,
        "district_code_clashes": DISTRICT_CODE_CLASHES,
        "panel_repeat_report": PANEL_REPEAT_REPORT,
        "panel_column_profile": PANEL_COLUMN_PROFILE,
        "stream_over_withdrawal_alerts": STREAM_OVER_WITHDRAWAL_ALERTS,
        "region_names": REGION_NAMES,
        "canonical_state_names": CANONICAL_STATE_NAMES,
        "unmatched_regions": UNMATCHED_REGIONS,
        "known_region_rows": KNOWN_REGION_ROWS,
        "feature_scale_factors": FEATURE_SCALE_FACTORS,
        "reference_scores": REFERENCE_SCORES,
        "risk_kpis": RISK_KPIS,
        "risk_kpis_by_state": RISK_KPIS_BY_STATE,
        "state_list": STATE_LIST,
        "anomalies_by_state": ANOMALIES_BY_STATE,
        "district_risk": DISTRICT_RISK,
        "top_risk_districts": TOP_RISK_DISTRICTS,
        "top_anomalies": TOP_ANOMALIES,
        "state_risk_map": STATE_RISK_MAP,
        "flag_label_agreement": FLAG_LABEL_AGREEMENT,
        "group_mean_forecast_rmse": GROUP_MEAN_FORECAST_RMSE,
        "assign_given_centres": ASSIGN_GIVEN_CENTRES,
        "commodity_silhouette": COMMODITY_SILHOUETTE,
    }
