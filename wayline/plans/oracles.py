"""Reference SQL for DuckDB that states what each query returns.

Each query's SQL reads the tables as views named after them (``trips``,
``agent_weights``, ...) and is written in another form from the Spark
plan: weighted statistics over rows repeated by weight, leg totals by
unnesting segments and regrouping, and point-in-polygon by testing every
edge of every zone whose bounding box holds the point.  The tests compare
the Spark result of each query with its SQL.
"""

from __future__ import annotations

# A plain decimal number, and the special floating-point words.
NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
SPECIAL = r"(?i)[+-]?(nan|inf|infinity)"


def _num(x: str, special: bool = True) -> str:
    ok = f"regexp_full_match(trim({x}), '{NUM}')"
    if special:
        ok += f" OR regexp_full_match(trim({x}), '{SPECIAL}')"
    return f"(CASE WHEN {ok} THEN TRY_CAST(trim({x}) AS DOUBLE) END)"


def _lenient(x: str) -> str:
    pat = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({x}, '{pat}') THEN TRY_CAST(replace({x}, 'T', ' ') AS TIMESTAMP) END)"


def _strict(x: str) -> str:
    pat = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"(CASE WHEN regexp_full_match(left({x}, 19), '{pat}') THEN TRY_CAST(left({x}, 19) AS TIMESTAMP) END)"


def _start_text(route: str) -> str:
    return f"(string_split({route}, '/')[3])"


def _end_text(route: str) -> str:
    t = f"string_split({route}, '/')"
    return f"(CASE WHEN len({t}) >= 3 THEN {t}[len({t}) - 2] END)"


def _duration(route: str) -> str:
    return (f"CAST(epoch({_strict(_end_text(route))}) - epoch({_strict(_start_text(route))}) AS BIGINT)")


ZONE_OF = ("CASE {s} WHEN '2' THEN 'Australia/Melbourne' WHEN '3' THEN 'Australia/Brisbane' "
           "WHEN '4' THEN 'Australia/Adelaide' WHEN '5' THEN 'Australia/Perth' "
           "WHEN '6' THEN 'Australia/Hobart' WHEN '7' THEN 'Australia/Darwin' "
           "ELSE 'Australia/Sydney' END")

CLEAN_WEIGHTS = f"""clean_weights AS (
  SELECT agentId, file_date, w AS weight FROM (
    SELECT agentId, file_date,
      CASE WHEN regexp_full_match(trim(weight), '{NUM}')
           THEN TRY_CAST(trunc(TRY_CAST(trim(weight) AS DOUBLE)) AS INTEGER) END AS w
    FROM agent_weights) WHERE w <> 0)"""

WT = CLEAN_WEIGHTS + f""",
wt AS (
  SELECT t.endGeoUnitId, t.startGeoUnitId, t.startTime, t.endTime, t.agentId, t.distance,
         t.listOfModes, t.listOfLinks, t.linksInfo, t.dominantMode, w.weight,
         o.state AS origin_state, o.gcc AS origin_gcc, o.sa4 AS origin_sa4, o.sa3 AS origin_sa3,
         d.state AS destination_state, d.gcc AS destination_gcc, d.sa4 AS destination_sa4,
         d.sa3 AS destination_sa3,
         timezone({ZONE_OF.format(s='o.state')}, t.startTime) AS startTimeConverted,
         t.file_date
  FROM trips t JOIN clean_weights w ON t.agentId = w.agentId AND t.file_date = w.file_date
  LEFT JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = t.startGeoUnitId
  LEFT JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = t.endGeoUnitId
  WHERE o.state = '1' OR d.state = '1')"""

WT_COLS = ("endGeoUnitId, startGeoUnitId, startTime, endTime, agentId, distance, listOfModes, "
           "listOfLinks, linksInfo, dominantMode, weight, origin_state, origin_gcc, origin_sa4, "
           "origin_sa3, destination_state, destination_gcc, destination_sa4, destination_sa3, "
           "startTimeConverted")


def _leg_cte(source: str, where: str = "TRUE") -> str:
    """Legs of ``source`` (one row id per source row) and their segment totals by regrouping."""
    return f""",
src AS (SELECT *, row_number() OVER () AS rid FROM {source} WHERE {where}),
legs AS (SELECT * EXCLUDE (lk, pos), lk.mode AS leg_mode, lk.routeTaken AS routeTaken,
                lk.startLon AS startLon, lk.startLat AS startLat, lk.endLon AS endLon, lk.endLat AS endLat,
                pos
         FROM (SELECT *, unnest(linksInfo) AS lk, generate_subscripts(linksInfo, 1) AS pos FROM src)
         WHERE lk.routeTaken IS NOT NULL),
segs AS (SELECT rid, pos, piece, sp, string_split(piece, '/') AS f
         FROM (SELECT rid, pos, unnest(string_split(routeTaken, '->')) AS piece,
                      generate_subscripts(string_split(routeTaken, '->'), 1) AS sp FROM legs)),
leg_tot AS (SELECT rid, pos, sum({_num('f[5]')}) AS dist,
                   list_filter(list(f[2] ORDER BY sp), lambda x: x IS NOT NULL) AS links
            FROM segs GROUP BY rid, pos),
legs2 AS (SELECT l.*, t.dist, t.links FROM legs l JOIN leg_tot t USING (rid, pos))"""


TRIP_LEGS_BODY = f"""WITH {WT}{_leg_cte('wt')},
merged AS (
  SELECT file_date, agentId, startTimeConverted, dominantMode, origin_state, destination_state,
         origin_gcc, destination_gcc, origin_sa4, destination_sa4, origin_sa3, destination_sa3,
         listOfModes, listOfLinks, distance, leg_mode, routeTaken,
         sum(dist) AS leg_distance, flatten(list(links)) AS leg_links, max(weight) AS weight
  FROM legs2
  GROUP BY file_date, agentId, startTimeConverted, dominantMode, origin_state, destination_state,
           origin_gcc, destination_gcc, origin_sa4, destination_sa4, origin_sa3, destination_sa3,
           listOfModes, listOfLinks, distance, leg_mode, routeTaken),
tlegs AS (
  SELECT agentId, startTimeConverted, dominantMode, origin_state, destination_state, origin_gcc,
         destination_gcc, origin_sa4, destination_sa4, origin_sa3, destination_sa3, listOfModes,
         leg_mode, {_lenient(_start_text('routeTaken'))} AS leg_start_time,
         {_lenient(_end_text('routeTaken'))} AS leg_end_time, distance AS original_trip_distance,
         leg_distance, leg_links, weight, CAST(startTimeConverted AS DATE) AS date, file_date
  FROM merged)"""

MULTIMODAL_BODY = f"""WITH {WT}{_leg_cte('wt', 'coalesce(len(listOfModes), 0) >= 2')},
legs3 AS (SELECT *, CAST(startLon AS VARCHAR) || ',' || CAST(startLat AS VARCHAR) AS start_loc,
                 CAST(endLon AS VARCHAR) || ',' || CAST(endLat AS VARCHAR) AS end_loc FROM legs2),
merged AS (
  SELECT file_date, agentId, startTimeConverted, dominantMode, origin_state, destination_state,
         origin_gcc, destination_gcc, origin_sa4, destination_sa4, leg_mode, routeTaken,
         start_loc, end_loc,
         sum(dist) AS leg_distance, flatten(list(links)) AS leg_links, max(weight) AS weight
  FROM legs3
  GROUP BY file_date, agentId, startTimeConverted, dominantMode, origin_state, destination_state,
           origin_gcc, destination_gcc, origin_sa4, destination_sa4, leg_mode, routeTaken,
           start_loc, end_loc),
mlegs AS (
  SELECT agentId, startTimeConverted, dominantMode, origin_sa4, destination_sa4,
         left({_start_text('routeTaken')}, 10) AS leg_start_date, leg_mode,
         {_start_text('routeTaken')} AS leg_start_time, {_end_text('routeTaken')} AS leg_end_time,
         {_duration('routeTaken')} AS leg_duration, start_loc, end_loc, leg_distance, leg_links,
         weight, file_date
  FROM merged),
monthly AS (
  SELECT month, agentId, leg_start_date, leg_mode, leg_start_time, leg_end_time, leg_duration,
         leg_distance, weight,
         {_num("string_split(start_loc, ',')[1]")} AS start_lon,
         {_num("string_split(start_loc, ',')[2]")} AS start_lat,
         {_num("string_split(end_loc, ',')[1]")} AS end_lon,
         {_num("string_split(end_loc, ',')[2]")} AS end_lat,
         array_to_string(leg_links, ',') AS listOfLinks
  FROM (SELECT DISTINCT left(file_date, 6) AS month, agentId, startTimeConverted, dominantMode,
               origin_sa4, destination_sa4, leg_start_date, leg_mode, leg_start_time, leg_end_time,
               leg_duration, start_loc, end_loc, leg_distance, leg_links, weight FROM mlegs)),
points AS (
  SELECT month, agentId, leg_mode, leg_start_date, leg_start_time, leg_end_time, leg_duration,
         leg_distance, listOfLinks AS listOflinks, weight,
         CASE WHEN start_lon IS NOT NULL AND start_lat IS NOT NULL AND NOT isnan(start_lon)
                   AND NOT isnan(start_lat) THEN {{'x': start_lon, 'y': start_lat}} END AS s_geom,
         CASE WHEN end_lon IS NOT NULL AND end_lat IS NOT NULL AND NOT isnan(end_lon)
                   AND NOT isnan(end_lat) THEN {{'x': end_lon, 'y': end_lat}} END AS e_geom
  FROM monthly)"""

MONTHLY_TRIPS = WT + """,
mtrips AS (
  SELECT month, startTimeConverted, agentId, dominantMode, origin_state, origin_gcc, origin_sa4,
         destination_state, destination_gcc, destination_sa4, distance, weight,
         CAST(startTimeConverted AS DATE) AS date
  FROM (SELECT DISTINCT left(file_date, 6) AS month, """ + WT_COLS + """ FROM wt))"""


def zone_cte(name: str, table: str, wkt: str, attrs: list[str]) -> str:
    """Edges and bounding boxes of a boundary table, zone key = first attribute."""
    a = ", ".join(attrs)
    k = attrs[0]
    return f"""{name}_raw AS (
  SELECT {a}, regexp_replace(regexp_replace(upper(trim({wkt})), '\\s+', ' ', 'g'),
                             '\\s*([(),])\\s*', '\\1', 'g') AS g FROM {table}),
{name}_rings AS (SELECT {k}, unnest(regexp_extract_all(g, '\\(([^()]+)\\)', 1)) AS ring,
                        generate_subscripts(regexp_extract_all(g, '\\(([^()]+)\\)', 1), 1) AS ri
                 FROM {name}_raw),
{name}_xy AS (
  SELECT {k}, ri, pi, TRY_CAST(string_split(trim(p), ' ')[1] AS DOUBLE) AS x,
         TRY_CAST(string_split(trim(p), ' ')[2] AS DOUBLE) AS y
  FROM (SELECT {k}, ri, unnest(string_split(ring, ',')) AS p,
               generate_subscripts(string_split(ring, ','), 1) AS pi FROM {name}_rings)),
{name}_edges AS (
  SELECT * FROM (SELECT {k}, x AS x1, y AS y1, lead(x) OVER w AS x2, lead(y) OVER w AS y2
                 FROM {name}_xy WINDOW w AS (PARTITION BY {k}, ri ORDER BY pi))
  WHERE x2 IS NOT NULL),
{name}_box AS (SELECT {k}, min(x) AS minx, max(x) AS maxx, min(y) AS miny, max(y) AS maxy
               FROM {name}_xy GROUP BY {k})"""


def contains_cte(name: str, zones: str, points: str, key: str, boundary: bool = False) -> str:
    """(pid, zone key) for each point ``(pid, px, py)`` of ``points`` inside a zone of ``zones``."""
    cross = "((e.x2 - e.x1) * (p.py - e.y1) - (p.px - e.x1) * (e.y2 - e.y1))"
    on = (f"({cross} = 0 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2) "
          f"AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2))")
    crosses = f"(((e.y1 > p.py) <> (e.y2 > p.py)) AND (({cross} > 0) = (e.y2 > e.y1)))"
    test = "(n % 2 = 1 OR on_b)" if boundary else "(n % 2 = 1 AND NOT on_b)"
    return f"""{name} AS (
  SELECT pid, {key} FROM (
    SELECT p.pid, b.{key}, bool_or({on}) AS on_b, sum(CASE WHEN {crosses} THEN 1 ELSE 0 END) AS n
    FROM {points} p JOIN {zones}_box b
      ON p.px BETWEEN b.minx AND b.maxx AND p.py BETWEEN b.miny AND b.maxy
    JOIN {zones}_edges e ON e.{key} = b.{key}
    GROUP BY p.pid, b.{key})
  WHERE {test})"""


def _leg_zones(level: str, table: str) -> str:
    attrs = [f"origin_{level}", "origin_gcc", "origin_state"]
    return f"""{MULTIMODAL_BODY},
{zone_cte('z', table, 'geom', attrs)},
lp AS (SELECT *, row_number() OVER () AS rid FROM points),
pts AS (SELECT rid * 2 AS pid, s_geom.x AS px, s_geom.y AS py FROM lp WHERE s_geom IS NOT NULL
        UNION ALL
        SELECT rid * 2 + 1, e_geom.x, e_geom.y FROM lp WHERE e_geom IS NOT NULL),
{contains_cte('inside', 'z', 'pts', f'origin_{level}')},
zattr AS (SELECT origin_{level} AS k, origin_gcc AS g, origin_state AS s FROM z_raw)
SELECT agentId, leg_mode, leg_start_date, leg_start_time, leg_end_time, leg_duration, leg_distance,
       listOflinks, weight, oz.k AS origin_{level}, oz.g AS origin_gcc, oz.s AS origin_state,
       dz.k AS destination_{level}, dz.g AS destination_gcc, dz.s AS destination_state
FROM lp
LEFT JOIN inside si ON si.pid = lp.rid * 2 LEFT JOIN zattr oz ON oz.k = si.origin_{level}
LEFT JOIN inside ei ON ei.pid = lp.rid * 2 + 1 LEFT JOIN zattr dz ON dz.k = ei.origin_{level}"""


CELL_POINTS = f"""cells AS (
  SELECT *, '505-02-' || lac || '-' || cell_id AS cgi,
         {_num('gda_94_longitude')} AS lon, {_num('gda_94_latitude')} AS lat,
         row_number() OVER () AS pid
  FROM cell_inventory),
cpts AS (SELECT pid, lon AS px, lat AS py FROM cells
         WHERE lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat))"""

CELL_ZONES = f"""{CELL_POINTS},
{zone_cte('a', 'sa1_boundaries', 'geometry', ['SA1_MAIN16', 'SA2_MAIN16', 'SA2_NAME16', 'STE_CODE16', 'STE_NAME16'])},
{zone_cte('b', 'suburb_boundaries', 'geometry', ['SSC_CODE16', 'SSC_NAME16'])},
{contains_cte('in_a', 'a', 'cpts', 'SA1_MAIN16')},
{contains_cte('in_b', 'b', 'cpts', 'SSC_CODE16')},
cz AS (
  SELECT c.cgi, c.site_name, c.cell_name, c.cell_status, c.lga_name, c.sa3_code, c.site_type,
         c.lon AS gda_94_longitude, c.lat AS gda_94_latitude, c.file_date,
         a.SA1_MAIN16 AS sa1, a.SA2_MAIN16 AS sa2, a.SA2_NAME16 AS sa2_name, a.STE_CODE16 AS state,
         a.STE_NAME16 AS state_name, b.SSC_NAME16 AS suburb_name, b.SSC_CODE16 AS suburb_code
  FROM cells c JOIN in_a ia ON ia.pid = c.pid JOIN a_raw a ON a.SA1_MAIN16 = ia.SA1_MAIN16
  JOIN in_b ib ON ib.pid = c.pid JOIN b_raw b ON b.SSC_CODE16 = ib.SSC_CODE16)"""

NEAR_HOME = """near AS (
  SELECT file_date, agent_id, home_sa2, work_sa2, stay_dur_mins, TRY_CAST(trunc(w) AS INTEGER) AS w
  FROM stays
  WHERE distance_from_home_1000 AND (left(home_sa2, 1) = '1' OR left(work_sa2, 1) = '1')),
days AS (
  SELECT file_date, agent_id, home_sa2, max(w) AS w, sum(stay_dur_mins) AS stay_dur_mins
  FROM near GROUP BY file_date, agent_id, home_sa2)"""


def _replicas(source: str, keys: str, value: str, weight: str) -> str:
    """Rows of ``source`` repeated ``weight`` times, numbered within each group by ``value``."""
    return f"""rep AS (
  SELECT {keys}, {value} AS v,
         row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM (SELECT *, unnest(range({weight})) AS _r FROM {source} WHERE {weight} >= 1)
  WHERE {value} IS NOT NULL)"""


def _rep_stats(source: str, keys: str, value: str, weight: str) -> str:
    """Count, sum, mean and lower median over rows repeated by weight."""
    return f"""{_replicas(source, keys, value, weight)},
med AS (SELECT {keys}, min(v) FILTER (WHERE rn * 2 >= n) AS median FROM rep GROUP BY {keys}),
tot AS (
  SELECT {keys}, count(*) AS cnt, sum({value}) AS total, avg({value}) AS mean
  FROM (SELECT *, unnest(range({weight})) AS _r FROM {source} WHERE {weight} >= 1)
  GROUP BY {keys})"""


HOME_STAY_STATS = f"""WITH {NEAR_HOME},
hd AS (SELECT * FROM days WHERE w >= 1 AND left(home_sa2, 1) = '1'),
{_rep_stats('hd', 'file_date, home_sa2', 'stay_dur_mins', 'w')},
names AS (SELECT DISTINCT sa2, sa2_name, sa3_name, sa4_name, gcc_name FROM geo_hierarchy)
SELECT t.home_sa2, t.file_date AS date, CAST(t.cnt AS BIGINT) AS unique_agents,
       t.total AS total_duration_mins, t.mean AS mean_stay_duration,
       m.median AS median_stay_duration, '1km within home_sa2' AS category,
       n.sa2_name, n.sa3_name, n.sa4_name, n.gcc_name
FROM tot t LEFT JOIN med m USING (file_date, home_sa2) JOIN names n ON n.sa2 = t.home_sa2"""

NATIONAL_NEAR = """near AS (
  SELECT file_date, agent_id, home_sa2, stay_dur_mins, TRY_CAST(trunc(w) AS INTEGER) AS w
  FROM stays WHERE distance_from_home_1000 AND home_sa2 IS NOT NULL),
days AS (
  SELECT file_date, agent_id, home_sa2, max(w) AS w, sum(stay_dur_mins) AS stay_dur_mins
  FROM near GROUP BY file_date, agent_id, home_sa2)"""

HOME_STAY_STATS_NATIONAL = f"""WITH {NATIONAL_NEAR},
hd AS (SELECT * FROM days WHERE w >= 1 AND left(home_sa2, 1) IN ('1','2','3','4','5','6','7','8','9')),
{_rep_stats('hd', 'file_date, home_sa2', 'stay_dur_mins', 'w')},
names AS (SELECT DISTINCT sa2, sa2_name, sa3_name, sa4_name, gcc_name FROM geo_hierarchy)
SELECT t.home_sa2, t.file_date AS date, CAST(t.cnt AS BIGINT) AS unique_agents,
       t.total AS total_duration_mins, t.mean AS mean_stay_duration,
       m.median AS median_stay_duration, '1km within home_sa2' AS category,
       n.sa2_name, n.sa3_name, n.sa4_name, n.gcc_name, left(t.home_sa2, 1) AS state
FROM tot t LEFT JOIN med m USING (file_date, home_sa2) JOIN names n ON n.sa2 = t.home_sa2"""


def _stay_by_area(code: str, name: str) -> str:
    return f"""WITH {NEAR_HOME},
hd AS (SELECT d.*, a.{code} AS code, a.{name} AS name
       FROM days d JOIN (SELECT DISTINCT sa2, {code}, {name} FROM geo_hierarchy) a ON a.sa2 = d.home_sa2
       WHERE d.w >= 1 AND left(d.home_sa2, 1) = '1'),
{_rep_stats('hd', 'file_date, code, name', 'stay_dur_mins', 'w')}
SELECT t.file_date AS date, t.code AS {code}, t.name AS {name}, CAST(t.cnt AS BIGINT) AS unique_agents,
       t.total AS total_duration_mins, t.mean AS mean_stay_duration, m.median AS median_stay_duration
FROM tot t LEFT JOIN med m ON m.file_date = t.file_date AND m.code = t.code
                         AND m.name IS NOT DISTINCT FROM t.name"""


def _quantile_cols(qs: dict[str, tuple[int, int]]) -> str:
    return ", ".join(f"min(v) FILTER (WHERE rn * {d} >= n * {num}) AS {k}" for k, (num, d) in qs.items())


WEIGHTED_STAY_QUANTILES = f"""WITH {NEAR_HOME},
{_replicas('days', 'file_date, home_sa2', 'stay_dur_mins', 'w')}
SELECT file_date, home_sa2, {_quantile_cols({'q10': (1, 10), 'q25': (1, 4), 'q50': (1, 2), 'q75': (3, 4), 'q90': (9, 10)})}
FROM rep GROUP BY file_date, home_sa2"""

TRIP_ID = "agentId, startTime, file_date"

LEG_ROWS = f"""leg_rows AS (
  SELECT {TRIP_ID}, CAST(pos - 1 AS INTEGER) AS leg_pos, lk.mode AS leg_mode,
         lk.routeTaken AS routeTaken, lk.startLon AS startLon, lk.startLat AS startLat,
         lk.endLon AS endLon, lk.endLat AS endLat
  FROM (SELECT *, unnest(linksInfo) AS lk, generate_subscripts(linksInfo, 1) AS pos FROM trips))"""

SEGMENTS = LEG_ROWS + f""",
leg_ids AS (SELECT *, row_number() OVER () AS lid FROM leg_rows WHERE routeTaken IS NOT NULL),
seg AS (
  SELECT lid, {TRIP_ID}, leg_pos, CAST(sp - 1 AS INTEGER) AS seg_pos, string_split(piece, '/') AS f
  FROM (SELECT *, unnest(string_split(routeTaken, '->')) AS piece,
               generate_subscripts(string_split(routeTaken, '->'), 1) AS sp FROM leg_ids))"""


ROUTE_QUALITY = "WITH " + LEG_ROWS + f""",
lr AS (SELECT *, row_number() OVER () AS lid FROM leg_rows),
pieces AS (SELECT lid, unnest(string_split(routeTaken, '->')) AS piece FROM lr WHERE routeTaken IS NOT NULL),
seg AS (SELECT lid, {_num("string_split(piece, '/')[5]")} AS d FROM pieces),
per_leg AS (SELECT lid, bool_or(d IS NOT NULL) AS has_d, bool_or(isnan(d)) AS has_nan FROM seg GROUP BY lid)
SELECT file_date, count(*) AS legs, count(*) FILTER (WHERE routeTaken IS NULL) AS null_route,
       count(*) FILTER (WHERE routeTaken = '') AS empty_route,
       count(*) FILTER (WHERE routeTaken IS NOT NULL AND {_lenient(_start_text('routeTaken'))} IS NULL) AS no_start,
       count(*) FILTER (WHERE routeTaken IS NOT NULL AND {_duration('routeTaken')} IS NULL) AS no_duration,
       count(*) FILTER (WHERE routeTaken IS NOT NULL AND NOT coalesce(p.has_d, FALSE)) AS no_distance,
       count(*) FILTER (WHERE routeTaken IS NOT NULL AND coalesce(p.has_nan, FALSE)) AS nan_distance
FROM lr LEFT JOIN per_leg p USING (lid) GROUP BY file_date"""

ZONE_AGREEMENT = MULTIMODAL_BODY + f""",
{zone_cte('a', 'sa1_zones', 'geom', ['origin_sa1', 'origin_sa4'])},
{zone_cte('b', 'sa4_zones', 'geom', ['origin_sa4'])},
lp AS (SELECT row_number() OVER () AS pid, s_geom FROM points),
pts AS (SELECT pid, s_geom.x AS px, s_geom.y AS py FROM lp WHERE s_geom IS NOT NULL),
{contains_cte('in_a', 'a', 'pts', 'origin_sa1')},
{contains_cte('in_b', 'b', 'pts', 'origin_sa4')},
pairs AS (
  SELECT a.origin_sa4 AS via_sa1, ib.origin_sa4 AS via_sa4
  FROM lp LEFT JOIN in_a ia ON ia.pid = lp.pid LEFT JOIN a_raw a ON a.origin_sa1 = ia.origin_sa1
  LEFT JOIN in_b ib ON ib.pid = lp.pid)
SELECT CASE WHEN via_sa1 IS NOT NULL AND via_sa4 IS NOT NULL AND via_sa1 = via_sa4 THEN 'agree'
            WHEN via_sa1 IS NOT NULL AND via_sa4 IS NOT NULL THEN 'differ'
            WHEN via_sa1 IS NOT NULL THEN 'sa1_only' WHEN via_sa4 IS NOT NULL THEN 'sa4_only'
            ELSE 'neither' END AS outcome, count(*) AS legs
FROM pairs GROUP BY 1"""

BOUNDARY_TABLE = """WITH g AS (
  SELECT SA1_MAIN16 AS sa1, regexp_replace(regexp_replace(upper(trim(geometry)), '\\s+', ' ', 'g'),
                                          '\\s*([(),])\\s*', '\\1', 'g') AS t
  FROM sa1_boundaries),
parts AS (
  SELECT sa1, unnest(CASE WHEN t LIKE 'MULTIPOLYGON%'
                          THEN string_split(regexp_extract(t, '^MULTIPOLYGON ?\\((.*)\\)$', 1), ')),((')
                          ELSE [regexp_extract(t, '^POLYGON ?\\((.*)\\)$', 1)] END) AS part,
         generate_subscripts(CASE WHEN t LIKE 'MULTIPOLYGON%'
                          THEN string_split(regexp_extract(t, '^MULTIPOLYGON ?\\((.*)\\)$', 1), ')),((')
                          ELSE [regexp_extract(t, '^POLYGON ?\\((.*)\\)$', 1)] END, 1) AS pi
  FROM g),
rings AS (
  SELECT sa1, pi, ri, ring FROM (
    SELECT sa1, pi, unnest(list_filter(regexp_extract_all(part, '([^()]+)', 1), lambda r: r <> ',')) AS ring,
           generate_subscripts(list_filter(regexp_extract_all(part, '([^()]+)', 1), lambda r: r <> ','), 1) AS ri
    FROM parts)),
xy AS (
  SELECT sa1, pi, ri, k, TRY_CAST(string_split(trim(p), ' ')[1] AS DOUBLE) AS x,
         TRY_CAST(string_split(trim(p), ' ')[2] AS DOUBLE) AS y
  FROM (SELECT sa1, pi, ri, unnest(string_split(ring, ',')) AS p,
               generate_subscripts(string_split(ring, ','), 1) AS k FROM rings)),
ed AS (SELECT sa1, pi, ri, x * lead(y) OVER w - lead(x) OVER w * y AS c
       FROM xy WINDOW w AS (PARTITION BY sa1, pi, ri ORDER BY k)),
ra AS (SELECT sa1, pi, ri, abs(sum(c) / 2) AS a FROM ed GROUP BY sa1, pi, ri)
SELECT b.sa1, CAST(b.n_parts AS INTEGER) AS n_parts, CAST(b.n_rings AS INTEGER) AS n_rings,
       CAST(b.n_points AS INTEGER) AS n_points, b.min_lon, b.max_lon, b.min_lat, b.max_lat, a.area
FROM (SELECT sa1, count(DISTINCT pi) AS n_parts, count(DISTINCT (pi, ri)) AS n_rings, count(*) AS n_points,
             min(x) AS min_lon, max(x) AS max_lon, min(y) AS min_lat, max(y) AS max_lat
      FROM xy GROUP BY sa1) b
JOIN (SELECT sa1, sum(CASE WHEN ri = 1 THEN a ELSE -a END) AS area FROM ra GROUP BY sa1) a USING (sa1)"""

def _points_in_sa1(boundary: bool) -> str:
    return f"""WITH {LEG_ROWS},
lr AS (SELECT *, row_number() OVER () AS pid FROM leg_rows),
pts AS (SELECT pid, startLon AS px, startLat AS py FROM lr),
{zone_cte('z', 'sa1_zones', 'geom', ['origin_sa1'])},
{contains_cte('inside', 'z', 'pts', 'origin_sa1', boundary)}
SELECT lr.agentId, lr.startTime, lr.file_date, lr.leg_pos, i.origin_sa1
FROM lr JOIN inside i ON i.pid = lr.pid"""


ORACLE_SQL: dict[str, str] = {
    "clean_weights": f"WITH {CLEAN_WEIGHTS} SELECT agentId, file_date, weight FROM clean_weights",

    "weighted_trips": f"WITH {WT} SELECT {WT_COLS} FROM wt",

    "trip_legs": TRIP_LEGS_BODY + """
SELECT * EXCLUDE (file_date) FROM tlegs""",

    "multimodal_legs": MULTIMODAL_BODY + """
SELECT * EXCLUDE (file_date) FROM mlegs""",

    "day_trips_to_legs": MULTIMODAL_BODY + """
SELECT * FROM mlegs""",

    "monthly_legs": MULTIMODAL_BODY + """
SELECT * EXCLUDE (month) FROM monthly""",

    "leg_points": MULTIMODAL_BODY + """
SELECT * EXCLUDE (month) FROM points""",

    "single_mode_trips": f"""WITH {WT}
SELECT *, CAST(startTimeConverted AS DATE) AS date FROM (
  SELECT DISTINCT left(file_date, 6) AS month, startTimeConverted, agentId, dominantMode,
         origin_state, origin_gcc, origin_sa4, destination_state, destination_gcc, destination_sa4,
         distance, weight, listOfLinks AS listofLinks, '1' AS retain
  FROM wt WHERE coalesce(len(listOfModes), 0) < 2) q""".replace("SELECT *, CAST", "SELECT * EXCLUDE (month), CAST"),

    "monthly_trips": f"WITH {MONTHLY_TRIPS} SELECT * EXCLUDE (month) FROM mtrips",

    "leg_zones_sa4": _leg_zones("sa4", "sa4_zones"),
    "leg_zones_sa1": _leg_zones("sa1", "sa1_zones"),
    "month_legs_to_sa4": _leg_zones("sa4", "sa4_zones"),
    "month_legs_to_sa1": _leg_zones("sa1", "sa1_zones"),

    "cell_zones": f"WITH {CELL_ZONES} SELECT * FROM cz",

    "cells_per_sa2": f"""WITH {CELL_ZONES}
SELECT sa2, sa2_name, count(DISTINCT cgi) AS cells, count(*) AS rows FROM cz GROUP BY sa2, sa2_name""",

    "cells_per_suburb": f"""WITH {CELL_ZONES}
SELECT suburb_code, suburb_name, count(DISTINCT cgi) AS cells, count(*) AS rows
FROM cz GROUP BY suburb_code, suburb_name""",

    "cell_sa3_mismatch": f"""WITH {CELL_ZONES},
h AS (SELECT DISTINCT geo_hierarchy_base_id, sa3 FROM geo_hierarchy)
SELECT cz.cgi, cz.site_name, cz.sa1, cz.sa3_code, h.sa3 AS location_sa3
FROM cz LEFT JOIN h ON h.geo_hierarchy_base_id = cz.sa1
WHERE cz.sa3_code IS NULL OR h.sa3 IS NULL OR cz.sa3_code <> h.sa3""",

    "point_in_zone_left": f"""WITH {CELL_POINTS},
{zone_cte('b', 'suburb_boundaries', 'geometry', ['SSC_CODE16', 'SSC_NAME16'])},
{contains_cte('in_b', 'b', 'cpts', 'SSC_CODE16')}
SELECT c.file_date, c.site_id, c.lac, c.cell_id, b.SSC_CODE16 AS suburb_code, b.SSC_NAME16 AS suburb_name
FROM cells c LEFT JOIN in_b i ON i.pid = c.pid LEFT JOIN b_raw b ON b.SSC_CODE16 = i.SSC_CODE16""",

    "cell_cgi": """SELECT file_date, site_id, lac, cell_id, '505-02-' || lac || '-' || cell_id AS cgi
FROM cell_inventory""",

    "home_stay_stats": HOME_STAY_STATS,
    "home_stay_median_approx": HOME_STAY_STATS,
    "home_stay_stats_national": HOME_STAY_STATS_NATIONAL,
    "stay_stats_by_sa3": _stay_by_area("sa3", "sa3_name"),
    "stay_stats_by_gcc": _stay_by_area("gcc", "gcc_name"),

    "near_home_stays": f"WITH {NEAR_HOME} SELECT * FROM near",
    "agent_daily_stay": f"WITH {NEAR_HOME} SELECT * FROM days",
    "expand_by_weight": f"""WITH {NEAR_HOME}
SELECT file_date, agent_id, home_sa2, w, stay_dur_mins, CAST(d AS INTEGER) AS dup_id,
       agent_id || '_' || CAST(d AS VARCHAR) AS new_id
FROM (SELECT *, unnest(range(1, w + 1)) AS d FROM days WHERE w >= 1)""",

    "weighted_stay_summary": f"""WITH {NEAR_HOME}
SELECT file_date, home_sa2, count(*) AS unique_agents, sum(stay_dur_mins) AS total_duration_mins,
       avg(stay_dur_mins) AS mean_stay_duration
FROM (SELECT *, unnest(range(w)) AS _r FROM days WHERE w >= 1)
GROUP BY file_date, home_sa2""",

    "weighted_stay_quantiles": WEIGHTED_STAY_QUANTILES,

    "attach_weights": f"""WITH {CLEAN_WEIGHTS}
SELECT t.agentId, t.startTime, t.file_date, t.startGeoUnitId, t.endGeoUnitId, w.weight
FROM trips t JOIN clean_weights w ON t.agentId = w.agentId AND t.file_date = w.file_date""",

    "attach_od_areas": """SELECT t.agentId, t.startTime, t.file_date, t.startGeoUnitId, t.endGeoUnitId,
       o.state AS origin_state, o.gcc AS origin_gcc, o.sa4 AS origin_sa4, o.sa3 AS origin_sa3,
       d.state AS destination_state, d.gcc AS destination_gcc, d.sa4 AS destination_sa4,
       d.sa3 AS destination_sa3
FROM trips t LEFT JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = t.startGeoUnitId
LEFT JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = t.endGeoUnitId""",

    "trips_touching_state": """SELECT t.agentId, t.startTime, t.file_date, t.startGeoUnitId, t.endGeoUnitId,
       o.state AS origin_state, d.state AS destination_state
FROM trips t LEFT JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = t.startGeoUnitId
LEFT JOIN geo_hierarchy d ON d.geo_hierarchy_base_id = t.endGeoUnitId
WHERE o.state = '1' OR d.state = '1'""",

    "local_start_time": f"""SELECT t.agentId, t.startTime, t.file_date, o.state AS origin_state,
       timezone({ZONE_OF.format(s='o.state')}, t.startTime) AS startTimeConverted,
       CAST(timezone({ZONE_OF.format(s='o.state')}, t.startTime) AS DATE) AS local_date
FROM trips t LEFT JOIN geo_hierarchy o ON o.geo_hierarchy_base_id = t.startGeoUnitId""",

    "trip_mode_branch": """SELECT agentId, startTime, file_date,
       CAST(coalesce(len(listOfModes), 0) AS INTEGER) AS n_modes,
       CASE WHEN coalesce(len(listOfModes), 0) >= 2 THEN 'multi' ELSE 'single' END AS branch
FROM trips""",

    "leg_rows": f"WITH {LEG_ROWS} SELECT * FROM leg_rows",

    "route_segments": f"""WITH {SEGMENTS}
SELECT {TRIP_ID}, leg_pos, seg_pos, f[1] AS direction, f[2] AS link, f[3] AS enter_text,
       f[4] AS exit_text, {_num('f[5]')} AS seg_distance
FROM seg""",

    "route_leg_times": f"""WITH {LEG_ROWS}
SELECT {TRIP_ID}, leg_pos, {_start_text('routeTaken')} AS leg_start_time,
       {_end_text('routeTaken')} AS leg_end_time,
       {_lenient(_start_text('routeTaken'))} AS leg_start_ts,
       {_lenient(_end_text('routeTaken'))} AS leg_end_ts,
       {_duration('routeTaken')} AS leg_duration
FROM leg_rows WHERE routeTaken IS NOT NULL""",

    "leg_totals_unmerged": f"""WITH {SEGMENTS}
SELECT any_value(agentId) AS agentId, any_value(startTime) AS startTime,
       any_value(file_date) AS file_date, any_value(leg_pos) AS leg_pos,
       sum({_num('f[5]')}) AS leg_distance,
       list_filter(list(f[2] ORDER BY seg_pos), lambda x: x IS NOT NULL) AS leg_links
FROM seg GROUP BY lid""",

    "route_quality_report": ROUTE_QUALITY,

    "trip_duplicates_report": """WITH d AS (SELECT DISTINCT * FROM trips),
r AS (SELECT file_date, count(*) AS rows FROM trips GROUP BY file_date),
dd AS (SELECT file_date, count(*) AS distinct_rows FROM d GROUP BY file_date),
nr AS (SELECT file_date, count(*) FILTER (WHERE c >= 2) AS near_repeats FROM (
         SELECT file_date, count(*) AS c FROM d
         GROUP BY agentId, startGeoUnitId, endGeoUnitId, startTime, distance, dominantMode,
                  listOfModes, listOfLinks, linksInfo, file_date)
       GROUP BY file_date)
SELECT r.file_date, r.rows, dd.distinct_rows, r.rows - dd.distinct_rows AS repeated_rows, nr.near_repeats
FROM r JOIN dd USING (file_date) JOIN nr USING (file_date)""",

    "weight_quality_report": f"""WITH p AS (
  SELECT file_date, agentId,
         CASE WHEN regexp_full_match(trim(weight), '{NUM}')
              THEN TRY_CAST(trunc(TRY_CAST(trim(weight) AS DOUBLE)) AS INTEGER) END AS w
  FROM agent_weights),
k AS (SELECT file_date, agentId, count(*) AS n,
             count(DISTINCT w) FILTER (WHERE w <> 0) AS kinds FROM p GROUP BY file_date, agentId),
r AS (SELECT file_date, count(*) AS rows, count(*) FILTER (WHERE w <> 0) AS kept,
             count(*) FILTER (WHERE w = 0) AS zero, count(*) FILTER (WHERE w < 0) AS negative,
             count(*) FILTER (WHERE w IS NULL) AS unreadable FROM p GROUP BY file_date)
SELECT r.file_date, r.rows, r.kept, r.zero, r.negative, r.unreadable,
       count(*) FILTER (WHERE k.n >= 2) AS repeated_keys,
       count(*) FILTER (WHERE k.kinds >= 2) AS conflicting_keys
FROM r JOIN k USING (file_date)
GROUP BY r.file_date, r.rows, r.kept, r.zero, r.negative, r.unreadable""",

    "weighted_population_daily": f"""WITH {CLEAN_WEIGHTS}
SELECT file_date, count(*) AS agents, CAST(sum(w) AS BIGINT) AS population FROM (
  SELECT file_date, agentId, max(weight) AS w FROM clean_weights GROUP BY file_date, agentId)
GROUP BY file_date""",

    "unknown_area_trips": """WITH ids AS (SELECT DISTINCT geo_hierarchy_base_id AS id FROM geo_hierarchy),
f AS (SELECT file_date,
             startGeoUnitId IS NULL OR startGeoUnitId NOT IN (SELECT id FROM ids) AS uo,
             endGeoUnitId IS NULL OR endGeoUnitId NOT IN (SELECT id FROM ids) AS ud
      FROM trips)
SELECT file_date, count(*) AS trips, count(*) FILTER (WHERE uo) AS unknown_origin,
       count(*) FILTER (WHERE ud) AS unknown_destination, count(*) FILTER (WHERE uo AND ud) AS both_unknown
FROM f GROUP BY file_date""",

    "agent_day_summary": f"""WITH {WT}
SELECT agentId, file_date, count(*) AS trips, sum(distance) AS distance, max(weight) AS weight,
       min(startTime) AS first_start, max(endTime) AS last_end
FROM wt GROUP BY agentId, file_date""",

    "od_matrix_sa3": f"""WITH {WT}
SELECT CAST(startTimeConverted AS DATE) AS date, origin_sa3, destination_sa3, count(*) AS trips,
       CAST(sum(weight) AS BIGINT) AS persons
FROM wt GROUP BY ALL""",

    "od_matrix_sa4": f"""WITH {MONTHLY_TRIPS}
SELECT date, origin_sa4, destination_sa4, count(*) AS trips, CAST(sum(weight) AS BIGINT) AS persons
FROM mtrips GROUP BY ALL""",

    "hourly_departures": f"""WITH {MONTHLY_TRIPS}
SELECT date, CAST(hour(startTimeConverted) AS INTEGER) AS hour, origin_gcc, count(*) AS trips,
       CAST(sum(weight) AS BIGINT) AS persons
FROM mtrips GROUP BY ALL""",

    "intrazonal_share": f"""WITH {MONTHLY_TRIPS}
SELECT date, origin_sa4, persons, intrazonal_persons,
       CASE WHEN persons <> 0 THEN intrazonal_persons / persons END AS share FROM (
  SELECT date, origin_sa4, CAST(sum(weight) AS BIGINT) AS persons,
         CAST(coalesce(sum(weight) FILTER (WHERE destination_sa4 = origin_sa4), 0) AS BIGINT) AS intrazonal_persons
  FROM mtrips WHERE origin_sa4 IS NOT NULL GROUP BY date, origin_sa4)""",

    "trip_distance_by_mode": f"""WITH {MONTHLY_TRIPS},
m AS (SELECT * FROM mtrips WHERE weight >= 1),
{_replicas('m', 'dominantMode', 'distance', 'weight')},
med AS (SELECT dominantMode, min(v) FILTER (WHERE rn * 2 >= n) AS median_distance FROM rep GROUP BY dominantMode),
s AS (SELECT dominantMode, count(*) AS trips, CAST(sum(weight) AS BIGINT) AS persons,
             sum(weight * distance) / sum(weight) FILTER (WHERE distance IS NOT NULL) AS mean_distance
      FROM m GROUP BY dominantMode)
SELECT s.dominantMode, s.trips, s.persons, s.mean_distance, med.median_distance
FROM s LEFT JOIN med ON med.dominantMode IS NOT DISTINCT FROM s.dominantMode""",

    "mode_share_daily": TRIP_LEGS_BODY + """
SELECT date, origin_sa4, leg_mode, legs, weighted_legs,
       CASE WHEN sum(weighted_legs) OVER (PARTITION BY date, origin_sa4) <> 0
            THEN weighted_legs / sum(weighted_legs) OVER (PARTITION BY date, origin_sa4) END AS share
FROM (SELECT date, origin_sa4, leg_mode, count(*) AS legs, CAST(sum(weight) AS BIGINT) AS weighted_legs
      FROM tlegs GROUP BY ALL)""",

    "link_volume_daily": TRIP_LEGS_BODY + """
SELECT date, link, count(*) AS traversals, CAST(sum(weight) AS BIGINT) AS weighted_traversals
FROM (SELECT date, weight, unnest(leg_links) AS link FROM tlegs) GROUP BY date, link""",

    "leg_duration_by_mode": MULTIMODAL_BODY + """,
m AS (SELECT * FROM monthly WHERE leg_duration IS NOT NULL AND weight >= 1),
""" + _replicas('m', 'leg_mode', 'leg_duration', 'weight') + """,
med AS (SELECT leg_mode, min(v) FILTER (WHERE rn * 2 >= n) AS median_duration FROM rep GROUP BY leg_mode),
s AS (SELECT leg_mode, count(*) AS legs, CAST(sum(weight) AS BIGINT) AS persons,
             sum(weight * leg_duration) / sum(weight) AS mean_duration FROM m GROUP BY leg_mode)
SELECT s.leg_mode, s.legs, s.persons, CAST(s.mean_duration AS DOUBLE) AS mean_duration, med.median_duration
FROM s LEFT JOIN med ON med.leg_mode IS NOT DISTINCT FROM s.leg_mode""",

    "leg_duration_quantiles_approx": MULTIMODAL_BODY + """,
m AS (SELECT * FROM monthly WHERE leg_duration IS NOT NULL AND weight >= 1),
""" + _replicas('m', 'leg_start_date, leg_mode', 'leg_duration', 'weight') + """,
q AS (SELECT leg_start_date, leg_mode, """ + _quantile_cols({'p10': (1, 10), 'p50': (1, 2), 'p90': (9, 10)}) + """
      FROM rep GROUP BY leg_start_date, leg_mode),
s AS (SELECT leg_start_date, leg_mode, count(*) AS legs, CAST(sum(weight) AS BIGINT) AS persons
      FROM m GROUP BY leg_start_date, leg_mode)
SELECT s.leg_start_date, s.leg_mode, s.legs, s.persons, q.p10, q.p50, q.p90
FROM s JOIN q ON q.leg_start_date IS NOT DISTINCT FROM s.leg_start_date
             AND q.leg_mode IS NOT DISTINCT FROM s.leg_mode""",

    "leg_od_sa4": f"""SELECT leg_start_date, origin_sa4, destination_sa4, count(*) AS legs,
       CAST(sum(weight) AS BIGINT) AS weighted_legs
FROM ({_leg_zones("sa4", "sa4_zones")}) z GROUP BY ALL""",

    "leg_od_sa1": f"""SELECT leg_start_date, origin_sa1, destination_sa1, count(*) AS legs,
       CAST(sum(weight) AS BIGINT) AS weighted_legs
FROM ({_leg_zones("sa1", "sa1_zones")}) z GROUP BY ALL""",

    "point_in_zone_strict": _points_in_sa1(False),
    "point_in_zone_boundary": _points_in_sa1(True),
    "zone_layer_agreement": ZONE_AGREEMENT,
    "boundary_table": BOUNDARY_TABLE,
    "distinct_agents_approx": """SELECT t.file_date, h.sa2 AS origin_sa2, count(DISTINCT t.agentId) AS agents
FROM trips t LEFT JOIN (SELECT DISTINCT geo_hierarchy_base_id, sa2 FROM geo_hierarchy) h
  ON h.geo_hierarchy_base_id = t.startGeoUnitId
GROUP BY t.file_date, h.sa2""",

    "cell_snapshot_changes": """WITH b AS (SELECT min(file_date) AS d1, max(file_date) AS d2 FROM cell_inventory),
s AS (SELECT file_date, '505-02-' || lac || '-' || cell_id AS cgi, min(lower(trim(cell_status))) AS st
      FROM cell_inventory WHERE lac IS NOT NULL AND cell_id IS NOT NULL GROUP BY ALL),
x AS (SELECT s.cgi, s.st FROM s, b WHERE s.file_date = b.d1),
y AS (SELECT s.cgi, s.st FROM s, b WHERE s.file_date = b.d2)
SELECT coalesce(x.cgi, y.cgi) AS cgi,
       CASE WHEN x.cgi IS NULL THEN 'added' WHEN y.cgi IS NULL THEN 'removed' ELSE 'status_changed' END AS change,
       x.st AS status_before, y.st AS status_after
FROM x FULL OUTER JOIN y ON x.cgi = y.cgi
WHERE x.st IS DISTINCT FROM y.st""",

    "leg_speed_by_mode": MULTIMODAL_BODY + """,
m AS (SELECT *, leg_distance / leg_duration * 3.6 AS speed FROM monthly
      WHERE leg_duration > 0 AND leg_distance IS NOT NULL AND NOT isnan(leg_distance)
        AND NOT isinf(leg_distance) AND weight >= 1),
""" + _replicas('m', 'leg_start_date, leg_mode', 'speed', 'weight') + """,
med AS (SELECT leg_start_date, leg_mode, min(v) FILTER (WHERE rn * 2 >= n) AS median_speed_kmh
        FROM rep GROUP BY leg_start_date, leg_mode),
s AS (SELECT leg_start_date, leg_mode, count(*) AS legs, CAST(sum(weight) AS BIGINT) AS persons,
             sum(weight * speed) / sum(weight) AS mean_speed_kmh FROM m GROUP BY leg_start_date, leg_mode)
SELECT s.leg_start_date, s.leg_mode, s.legs, s.persons, s.mean_speed_kmh, med.median_speed_kmh
FROM s LEFT JOIN med ON med.leg_start_date IS NOT DISTINCT FROM s.leg_start_date
                    AND med.leg_mode IS NOT DISTINCT FROM s.leg_mode""",

    "trip_length_bands": f"""WITH {MONTHLY_TRIPS}
SELECT date, origin_sa4,
       CASE WHEN distance IS NULL OR isnan(distance) OR distance < 0 THEN 'unknown'
            WHEN distance < 1000 THEN '0-1km' WHEN distance < 5000 THEN '1-5km'
            WHEN distance < 20000 THEN '5-20km' ELSE '20km+' END AS band,
       count(*) AS trips, CAST(sum(weight) AS BIGINT) AS persons
FROM mtrips WHERE weight >= 1 GROUP BY ALL""",

    "stay_stats_by_sa4": _stay_by_area("sa4", "sa4_name"),

    "cell_status_by_sa2": f"""WITH {CELL_ZONES}
SELECT file_date, sa2, lower(trim(cell_status)) AS status, count(DISTINCT cgi) AS cells, count(*) AS rows
FROM cz GROUP BY ALL""",

    "od_matrix_sa2": f"""WITH {WT},
h AS (SELECT DISTINCT geo_hierarchy_base_id AS u, sa2 FROM geo_hierarchy)
SELECT CAST(wt.startTimeConverted AS DATE) AS date, o.sa2 AS origin_sa2, d.sa2 AS destination_sa2,
       count(*) AS trips, CAST(sum(wt.weight) AS BIGINT) AS persons
FROM wt LEFT JOIN h o ON o.u = wt.startGeoUnitId LEFT JOIN h d ON d.u = wt.endGeoUnitId
GROUP BY ALL""",

    "cell_coverage_gaps": f"""WITH {CELL_POINTS},
{zone_cte('a', 'sa1_boundaries', 'geometry', ['SA1_MAIN16', 'SA2_MAIN16', 'SA2_NAME16'])},
live AS (SELECT pid, px, py FROM cpts JOIN cells USING (pid) WHERE lower(trim(cell_status)) = 'in service'),
{contains_cte('in_a', 'a', 'live', 'SA1_MAIN16')},
covered AS (SELECT DISTINCT c.file_date, i.SA1_MAIN16 AS sa1 FROM in_a i JOIN cells c USING (pid)),
snaps AS (SELECT DISTINCT file_date FROM cell_inventory)
SELECT s.file_date, a.SA1_MAIN16 AS sa1, a.SA2_MAIN16 AS sa2, a.SA2_NAME16 AS sa2_name
FROM a_raw a CROSS JOIN snaps s
WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.sa1 = a.SA1_MAIN16 AND v.file_date = s.file_date)""",
}
