"""Reference SQL (DuckDB) for slot durations and peak concurrency per screen position."""

_VALID = """regexp_full_match({c}, '[0-9]{{14}}') AND try_strptime({c}, '%Y%m%d%H%M%S') IS NOT NULL"""

SLOT_DURATION_STATS = """
WITH d AS (
  SELECT nudge_id, CAST(epoch(strptime(end_dt, '%Y%m%d%H%M%S')) - epoch(strptime(start_dt, '%Y%m%d%H%M%S'))
                        AS BIGINT) AS seconds
  FROM slot WHERE """ + _VALID.format(c="start_dt") + " AND " + _VALID.format(c="end_dt") + """ AND end_dt >= start_dt),
r AS (SELECT nudge_id, seconds, row_number() OVER (PARTITION BY nudge_id ORDER BY seconds) AS rn,
             count(*) OVER (PARTITION BY nudge_id) AS n FROM d)
SELECT nudge_id, max(n) AS slots, min(seconds) AS min_seconds, max(seconds) AS max_seconds,
       avg(seconds) AS avg_seconds,
       max(seconds) FILTER (WHERE rn = greatest(1, CAST(ceil(n * 50 / 100.0) AS BIGINT))) AS p50_seconds,
       max(seconds) FILTER (WHERE rn = greatest(1, CAST(ceil(n * 90 / 100.0) AS BIGINT))) AS p90_seconds
FROM r GROUP BY nudge_id
"""

PLACEMENT_PEAK_OVERLAP = """
WITH v AS (
  SELECT exposure_id, slot_idx, epoch(strptime(start_dt, '%Y%m%d%H%M%S'))::BIGINT AS s,
         epoch(strptime(coalesce(end_dt, start_dt), '%Y%m%d%H%M%S'))::BIGINT AS e
  FROM slot
  WHERE exposure_id IS NOT NULL AND slot_idx IS NOT NULL AND """ + _VALID.format(c="start_dt") + " AND " + \
    _VALID.format(c="coalesce(end_dt, start_dt)") + """ AND coalesce(end_dt, start_dt) >= start_dt),
ev AS (SELECT exposure_id, slot_idx, t, sum(d) AS d FROM (
         SELECT exposure_id, slot_idx, s AS t, 1 AS d FROM v UNION ALL
         SELECT exposure_id, slot_idx, e + 1, -1 FROM v) GROUP BY 1, 2, 3),
run AS (SELECT exposure_id, slot_idx, t,
               sum(d) OVER (PARTITION BY exposure_id, slot_idx ORDER BY t) AS c FROM ev),
best AS (SELECT exposure_id, slot_idx, max(c) AS peak FROM run GROUP BY 1, 2)
SELECT b.exposure_id, b.slot_idx, (SELECT count(*) FROM v WHERE v.exposure_id = b.exposure_id
                                   AND v.slot_idx = b.slot_idx) AS slots, b.peak,
       strftime(to_timestamp(min(r.t)) AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS peak_at
FROM best b JOIN run r ON r.exposure_id = b.exposure_id AND r.slot_idx = b.slot_idx AND r.c = b.peak
GROUP BY b.exposure_id, b.slot_idx, b.peak
"""

SLOT_DURATION_COUNTS = """
SELECT nudge_id, count(*) AS slots FROM slot
WHERE """ + _VALID.format(c="start_dt") + " AND " + _VALID.format(c="end_dt") + """ AND end_dt >= start_dt
GROUP BY nudge_id
"""
