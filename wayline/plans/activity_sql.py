"""Reference SQL for DuckDB of the activity queries, written another way than the Spark plans.

Nearest sites come from all pairs, tours from looking back at each trip for
the one that left home, and places from testing all edges of all zones.
"""

from wayline.plans.oracles import WT, ZONE_OF, _end_text, _lenient, _num, _start_text, contains_cte, zone_cte

_STAY_POINTS = f"""s AS (
  SELECT *, row_number() OVER () AS pid FROM (
    SELECT * EXCLUDE (w), CAST(trunc(w) AS BIGINT) AS w, {_num('string_split(coords, chr(44))[1]')} AS px, {_num('string_split(coords, chr(44))[2]')} AS py
    FROM stays WHERE w >= 1 AND w < 2147483648 AND len(string_split(coords, ',')) = 2)
  WHERE isfinite(px) AND isfinite(py))"""

_UNITS = "u AS (SELECT DISTINCT geo_hierarchy_base_id AS unit, sa2, state FROM geo_hierarchy)"

SITE_CATCHMENT = f"""WITH {_STAY_POINTS},
sites AS (
  SELECT DISTINCT file_date AS snapshot, site_id, {_num('gda_94_longitude')} AS x, {_num('gda_94_latitude')} AS y
  FROM cell_inventory WHERE lower(trim(cell_status, ' ' || chr(9) || chr(10) || chr(13))) = 'in service'),
dated AS (SELECT s.*, (SELECT max(file_date) FROM cell_inventory c WHERE c.file_date <= s.file_date) AS snapshot FROM s),
met AS (
  SELECT d.file_date, d.snapshot, d.agent_id, d.w, t.site_id, sqrt((d.px - t.x) * (d.px - t.x) + (d.py - t.y) * (d.py - t.y)) AS far,
         row_number() OVER (PARTITION BY d.pid ORDER BY sqrt((d.px - t.x) * (d.px - t.x) + (d.py - t.y) * (d.py - t.y)), t.site_id) AS k
  FROM dated d JOIN sites t ON t.snapshot = d.snapshot AND isfinite(t.x) AND isfinite(t.y)),
agents AS (SELECT file_date, site_id, snapshot, agent_id, max(w) AS w, max(far) AS far FROM met WHERE k = 1 GROUP BY ALL)
SELECT file_date, site_id, snapshot, count(*) AS agents, CAST(sum(w) AS BIGINT) AS persons, max(far) AS farthest FROM agents GROUP BY ALL"""

HOURLY_POPULATION = f"""WITH {_STAY_POINTS},
{zone_cte('a', 'sa1_boundaries', 'geometry', ['SA1_MAIN16', 'SA2_MAIN16'])},
{contains_cte('inside', 'a', 's', 'SA1_MAIN16')},
hours AS (SELECT unnest(generate_series(min(date_trunc('hour', in_time_local)), max(out_time_local), INTERVAL 1 HOUR)) AS hour FROM stays),
present AS (
  SELECT h.hour, a.SA2_MAIN16 AS sa2, s.agent_id, max(s.w) AS w
  FROM s JOIN inside USING (pid) JOIN a_raw a USING (SA1_MAIN16) JOIN hours h ON s.in_time_local < h.hour + INTERVAL 1 HOUR AND s.out_time_local > h.hour
  WHERE s.out_time_local > s.in_time_local GROUP BY ALL)
SELECT hour, sa2, count(*) AS agents, CAST(sum(w) AS BIGINT) AS persons FROM present GROUP BY ALL"""

HOME_TOURS = f"""WITH {_UNITS},
often AS (SELECT agent_id, home_sa2, count(*) AS n FROM stays WHERE home_sa2 IS NOT NULL GROUP BY ALL),
homes AS (SELECT agent_id, home_sa2 FROM often QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY n DESC, home_sa2) = 1),
t AS (
  SELECT agentId, startTime, min(startGeoUnitId) AS a, min(endGeoUnitId) AS b, max(endTime) AS endTime, max(distance) AS distance FROM trips GROUP BY ALL),
known AS (
  SELECT t.*, h.home_sa2, ub.sa2 AS to_sa2, coalesce(ua.sa2 = h.home_sa2, FALSE) AS leaves, coalesce(ub.sa2 = h.home_sa2, FALSE) AS returns
  FROM t JOIN homes h ON h.agent_id = t.agentId LEFT JOIN u ua ON ua.unit = t.a LEFT JOIN u ub ON ub.unit = t.b),
toured AS (
  SELECT k.*, (SELECT max(l.startTime) FROM known l WHERE l.agentId = k.agentId AND l.leaves AND l.startTime <= k.startTime) AS tour_start FROM known k),
kept AS (
  SELECT * FROM toured k WHERE tour_start IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM known r WHERE r.agentId = k.agentId AND r.returns AND r.startTime >= k.tour_start AND r.startTime < k.startTime))
SELECT agentId, home_sa2, tour_start, last(endTime ORDER BY startTime) AS tour_end, count(*) AS trips, sum(distance) AS distance,
       count(DISTINCT CASE WHEN to_sa2 <> home_sa2 THEN to_sa2 END) AS areas, bool_or(returns) AS returned
FROM kept GROUP BY agentId, home_sa2, tour_start"""

WORK_ATTENDANCE = f"""WITH {_UNITS},
workers AS (
  SELECT file_date, agent_id, home_sa2, work_sa2, max(CAST(trunc(w) AS BIGINT)) AS w FROM stays
  WHERE home_sa2 IS NOT NULL AND work_sa2 IS NOT NULL AND w >= 1 AND w < 2147483648 GROUP BY ALL),
seen AS (SELECT *, EXISTS (SELECT 1 FROM trips t JOIN u ON u.unit = t.endGeoUnitId
                           WHERE t.agentId = agent_id AND t.file_date = k.file_date AND u.sa2 = work_sa2) AS there FROM workers k)
SELECT file_date, home_sa2, work_sa2, CAST(sum(w) AS BIGINT) AS workers, CAST(coalesce(sum(w) FILTER (there), 0) AS BIGINT) AS attended,
       coalesce(sum(w) FILTER (there), 0) / sum(w) AS share
FROM seen GROUP BY ALL"""

WORKPLACE_ACCESS = f"""WITH {_UNITS},
places AS (SELECT work_sa2 AS sa2, sum(w) AS w FROM (
  SELECT work_sa2, agent_id, trunc(max(w)) AS w FROM stays WHERE work_sa2 IS NOT NULL AND w < 2147483648 GROUP BY ALL) WHERE w >= 1 GROUP BY ALL),
t AS (SELECT DISTINCT agentId, startTime, endTime, startGeoUnitId AS a, endGeoUnitId AS b FROM trips WHERE endTime > startTime),
pairs AS (
  SELECT o.sa2 AS origin_sa2, d.sa2 AS sa2, quantile_disc(epoch_us(endTime) - epoch_us(startTime), 0.5) <= 1800000000 AS near
  FROM t JOIN u o ON o.unit = t.a JOIN u d ON d.unit = t.b GROUP BY ALL)
SELECT origin_sa2, count(*) AS destinations, count(*) FILTER (near) AS reachable, CAST(coalesce(sum(w) FILTER (near), 0) AS BIGINT) AS workplaces,
       coalesce(sum(w) FILTER (near), 0) / (SELECT sum(w) FROM places) AS share
FROM pairs LEFT JOIN places USING (sa2) GROUP BY ALL"""

LINK_SPEEDS = f"""WITH {_UNITS},
pieces AS (
  SELECT agentId, startGeoUnitId, lk.mode AS mode, unnest(string_split(lk.routeTaken, '->')) AS piece
  FROM (SELECT agentId, startGeoUnitId, unnest(linksInfo) AS lk FROM trips)),
f AS (SELECT *, string_split(piece, '/') AS f FROM pieces),
seg AS (
  SELECT agentId, startGeoUnitId, mode, f[1] AS direction, f[2] AS link, {_lenient('f[3]')} AS enter, {_lenient('f[4]')} AS leave, {_num('f[5]')} AS m FROM f),
x AS (
  SELECT DISTINCT agentId, mode, direction, link, enter, leave, m,
         hour(timezone({ZONE_OF.format(s='u.state')}, timezone('UTC', enter))) AS hour
  FROM seg LEFT JOIN u ON u.unit = startGeoUnitId WHERE link IS NOT NULL AND leave > enter AND m > 0 AND isfinite(m)),
v AS (SELECT *, (epoch_us(leave) - epoch_us(enter)) / 1e6 AS s FROM x),
usual AS (SELECT mode, link, direction, sum(m) / sum(s) AS speed FROM v GROUP BY ALL)
SELECT v.mode, v.link, v.direction, CAST(hour AS INTEGER) AS hour, count(*) AS traversals, sum(m) / sum(s) * 3.6 AS mean_kmh,
       quantile_disc(m / s * 3.6, 0.5) AS median_kmh, sum(m) / sum(s) / any_value(speed) AS relative_speed
FROM v JOIN usual ON usual.link = v.link AND usual.mode IS NOT DISTINCT FROM v.mode AND usual.direction IS NOT DISTINCT FROM v.direction
GROUP BY v.mode, v.link, v.direction, hour"""

INTERCHANGE_WAITS = f"""WITH {WT},
d AS (SELECT DISTINCT * EXCLUDE (file_date) FROM wt WHERE weight >= 1),
steps AS (SELECT CAST(startTimeConverted AS DATE) AS date, weight, linksInfo AS l, unnest(generate_series(1, len(linksInfo) - 1)) AS i FROM d),
s AS (
  SELECT date, weight, l[i].mode AS from_mode, l[i + 1].mode AS to_mode, l[i + 1].startLon AS px, l[i + 1].startLat AS py, row_number() OVER () AS pid,
         (epoch_us({_lenient(_start_text('(l[i + 1].routeTaken)'))}) - epoch_us({_lenient(_end_text('(l[i].routeTaken)'))})) / 1e6 AS wait FROM steps),
{zone_cte('a', 'sa1_zones', 'geom', ['origin_sa1', 'origin_sa2'])},
{contains_cte('inside', 'a', 's', 'origin_sa1')},
places AS (SELECT DISTINCT pid, origin_sa2 AS sa2 FROM inside JOIN a_raw USING (origin_sa1)),
c AS (SELECT * FROM s LEFT JOIN places USING (pid)),
g AS (SELECT *, sum(CASE WHEN wait IS NOT NULL THEN weight END) OVER (PARTITION BY date, sa2, from_mode, to_mode ORDER BY wait NULLS LAST) AS cum,
             sum(CASE WHEN wait IS NOT NULL THEN weight END) OVER (PARTITION BY date, sa2, from_mode, to_mode) AS tot FROM c)
SELECT date, sa2, from_mode, to_mode, count(*) AS transfers, CAST(sum(weight) AS BIGINT) AS persons,
       sum(weight * wait) / sum(CASE WHEN wait IS NOT NULL THEN weight END) AS mean_wait, min(CASE WHEN cum * 2 >= tot THEN wait END) AS median_wait
FROM g GROUP BY ALL"""

ACTIVITY_SQL = {
    "home_tours": HOME_TOURS,
    "hourly_population_by_sa2": HOURLY_POPULATION,
    "site_catchment_daily": SITE_CATCHMENT,
    "work_attendance": WORK_ATTENDANCE,
    "workplace_access": WORKPLACE_ACCESS,
    "link_speed_profile": LINK_SPEEDS,
    "interchange_waits": INTERCHANGE_WAITS,
}
