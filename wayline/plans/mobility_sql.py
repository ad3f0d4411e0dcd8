"""Reference SQL for DuckDB of the planning tables, written another way than the Spark plans.

Flows are published level by level from the trips that are left, and a day's
use of time comes from testing every piece between two moments against all spans.
"""

from wayline.plans.oracles import BOUNDARY_TABLE, WT, ZONE_OF, _num, contains_cte, zone_cte

_LEVELS = ("sa2", "sa3", "sa4", "state")


def _release() -> str:
    sql = f"""WITH {WT},
h AS (SELECT DISTINCT geo_hierarchy_base_id AS unit, sa2, sa3, sa4, state FROM geo_hierarchy),
trip AS (SELECT DISTINCT * EXCLUDE (file_date), left(file_date, 6) AS month FROM wt WHERE weight >= 1),
left_0 AS (SELECT month, agentId, weight, o, d FROM trip JOIN h o ON o.unit = startGeoUnitId JOIN h d ON d.unit = endGeoUnitId)"""
    for i, lv in enumerate(_LEVELS):
        sql += f""",
out_{i} AS (SELECT month, '{lv}' AS level, o.{lv} AS origin, d.{lv} AS destination, count(*) AS trips, count(DISTINCT agentId) AS agents,
                   CAST(sum(weight) AS BIGINT) AS persons FROM left_{i} GROUP BY ALL HAVING count(DISTINCT agentId) >= 10),
left_{i + 1} AS (SELECT * FROM left_{i} l WHERE NOT EXISTS (
  SELECT 1 FROM out_{i} p WHERE p.month = l.month AND p.origin = l.o.{lv} AND p.destination = l.d.{lv}))"""
    return sql + " " + " UNION ALL ".join(f"SELECT * FROM out_{i}" for i in range(len(_LEVELS)))


MOBILITY_CHANGE = f"""WITH {WT},
days AS (SELECT DISTINCT file_date, dayofweek(strptime(file_date, '%Y%m%d')) AS wd FROM trips),
areas AS (SELECT DISTINCT sa4 FROM geo_hierarchy WHERE state = '1'),
moved AS (SELECT file_date, origin_sa4 AS sa4, CAST(sum(weight) AS BIGINT) AS travel FROM (SELECT DISTINCT * FROM wt WHERE weight >= 1) GROUP BY ALL),
near AS (
  SELECT file_date, agent_id, home_sa2, max(trunc(w)) AS w, sum(stay_dur_mins) AS mins FROM stays
  WHERE distance_from_home_1000 AND (home_sa2 LIKE '1%' OR work_sa2 LIKE '1%') GROUP BY ALL),
home AS (SELECT file_date, sa4, sum(w * mins) / sum(w) AS home_mins FROM near JOIN (SELECT DISTINCT sa2, sa4 FROM geo_hierarchy) ON sa2 = home_sa2
         WHERE w >= 1 AND mins IS NOT NULL GROUP BY ALL),
t AS (SELECT file_date, wd, sa4, coalesce(travel, 0) AS travel, home_mins
      FROM days CROSS JOIN areas LEFT JOIN moved USING (file_date, sa4) LEFT JOIN home USING (file_date, sa4)),
usual AS (SELECT sa4, wd, quantile_disc(travel, 0.5) AS usual_travel, quantile_disc(home_mins, 0.5) AS usual_home_mins
          FROM t WHERE file_date BETWEEN '20200301' AND '20200328' GROUP BY ALL)
SELECT file_date, sa4, travel, usual_travel, travel / nullif(usual_travel, 0) AS travel_ratio,
       home_mins, usual_home_mins, home_mins / nullif(usual_home_mins, 0) AS home_ratio
FROM t LEFT JOIN usual USING (sa4, wd)"""

TIME_USE = f"""WITH often AS (SELECT agent_id, home_sa2, count(*) AS n FROM stays WHERE home_sa2 IS NOT NULL GROUP BY ALL),
homes AS (SELECT agent_id, home_sa2 FROM often QUALIFY row_number() OVER (PARTITION BY agent_id ORDER BY n DESC, home_sa2) = 1),
k AS (SELECT *, row_number() OVER () AS pid, {_num('string_split(coords, chr(44))[1]')} AS px, {_num('string_split(coords, chr(44))[2]')} AS py FROM stays),
pts AS (SELECT * FROM k WHERE len(string_split(coords, ',')) = 2 AND isfinite(px) AND isfinite(py)),
{zone_cte('a', 'sa1_boundaries', 'geometry', ['SA1_MAIN16', 'SA2_MAIN16'])},
{contains_cte('inside', 'a', 'pts', 'SA1_MAIN16')},
at_work AS (SELECT DISTINCT pid FROM inside JOIN a_raw a USING (SA1_MAIN16) JOIN k USING (pid) WHERE a.SA2_MAIN16 = work_sa2),
u AS (SELECT DISTINCT geo_hierarchy_base_id AS unit, state FROM geo_hierarchy),
spans AS (
  SELECT agent_id, in_time_local AS a, out_time_local AS b, CASE WHEN distance_from_home_1000 THEN 2 WHEN pid IN (FROM at_work) THEN 3 ELSE 4 END AS rank,
         CASE WHEN abs(w) < 2147483648 THEN CAST(trunc(w) AS BIGINT) END AS w
  FROM k WHERE out_time_local > in_time_local
  UNION ALL
  SELECT agentId, timezone({ZONE_OF.format(s='state')}, startTime), timezone({ZONE_OF.format(s='state')}, endTime), 1, NULL
  FROM trips LEFT JOIN u ON unit = startGeoUnitId WHERE endTime > startTime),
agent_days AS (
  SELECT agent_id, date, max(w) AS w FROM (SELECT *, unnest(generate_series(date_trunc('day', a), b, INTERVAL 1 DAY)) AS date FROM spans WHERE b > a)
  WHERE b > date GROUP BY ALL HAVING max(w) >= 1),
cuts AS (
  SELECT agent_id, date, unnest([date, date + INTERVAL 1 DAY]) AS cut FROM agent_days
  UNION SELECT d.agent_id, date, unnest([greatest(a, date), least(b, date + INTERVAL 1 DAY)])
  FROM agent_days d JOIN spans s ON s.agent_id = d.agent_id AND a < date + INTERVAL 1 DAY AND b > date AND b > a),
pieces AS (SELECT agent_id, date, cut, lead(cut) OVER (PARTITION BY agent_id, date ORDER BY cut) AS until FROM cuts),
known AS (SELECT p.*, (epoch_us(until) - epoch_us(cut)) / 6e7 AS mins,
                 coalesce((SELECT min(rank) FROM spans s WHERE s.agent_id = p.agent_id AND s.a <= p.cut AND s.b >= p.until), 5) AS rank
          FROM pieces p WHERE until IS NOT NULL),
spent AS (SELECT agent_id, date, {', '.join(f'coalesce(sum(mins) FILTER (rank = {i}), 0) AS m{i}' for i in range(1, 6))} FROM known GROUP BY ALL)
SELECT CAST(date AS DATE) AS date, home_sa2, CAST(sum(w) AS BIGINT) AS persons, sum(w * m1) / sum(w) AS travel_mins, sum(w * m2) / sum(w) AS home_mins,
       sum(w * m3) / sum(w) AS work_mins, sum(w * m4) / sum(w) AS elsewhere_mins, sum(w * m5) / sum(w) AS unknown_mins
FROM agent_days JOIN spent USING (agent_id, date) JOIN homes USING (agent_id) GROUP BY ALL"""

CELL_DENSITY = f"""WITH land AS (
  SELECT SA2_MAIN16 AS sa2, sum(area) AS area FROM ({BOUNDARY_TABLE}) b JOIN sa1_boundaries ON SA1_MAIN16 = b.sa1 GROUP BY ALL),
live AS (
  SELECT *, row_number() OVER () AS pid, {_num('gda_94_longitude')} AS px, {_num('gda_94_latitude')} AS py FROM cell_inventory
  WHERE lower(trim(cell_status, ' ' || chr(9) || chr(10) || chr(13))) = 'in service'),
{zone_cte('a', 'sa1_boundaries', 'geometry', ['SA1_MAIN16', 'SA2_MAIN16'])},
{contains_cte('inside', 'a', 'live', 'SA1_MAIN16')},
found AS (SELECT file_date, a.SA2_MAIN16 AS sa2, count(DISTINCT lac || '/' || cell_id) AS cells
          FROM inside JOIN live USING (pid) JOIN a_raw a USING (SA1_MAIN16) GROUP BY ALL)
SELECT file_date, sa2, area, coalesce(cells, 0) AS cells, coalesce(cells, 0) / nullif(area, 0) AS density
FROM (SELECT DISTINCT file_date FROM cell_inventory) CROSS JOIN land LEFT JOIN found USING (file_date, sa2)"""

MOBILITY_SQL = {
    "od_release": _release(),
    "mobility_change_daily": MOBILITY_CHANGE,
    "time_use_daily": TIME_USE,
    "cell_density_by_sa2": CELL_DENSITY,
}
