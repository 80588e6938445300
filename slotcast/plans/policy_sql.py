"""Reference SQL (DuckDB) for the fan-out of policy rows and its aggregates, at the default parameters
(as_of 2024-02-15 09:05:32, day 1, stb_ver 'v532')."""

# Policy fan-out keys of one or more days: (day label, T, D) rows in ``days``.
FANOUT = """
SELECT d.k, s.slot_id, l.seg_id, m.stb_type AS stb_group, sm.model AS stb_model, s.exposure_id, d.t, d.d8
FROM slot s JOIN days d ON s.start_dt IS NOT NULL AND (
    (d.d8 || '000000' >= s.start_dt AND d.d8 || '000000' <= coalesce(s.end_dt, s.start_dt))
    OR (s.start_dt >= d.d8 || '000000' AND s.start_dt <= d.d8 || '235959' AND d.t < coalesce(s.end_dt, s.start_dt))
    OR (s.nudge_id = '14' AND regexp_full_match(s.start_dt, '[0-9]{14}')
        AND try_strptime(s.start_dt, '%Y%m%d%H%M%S') IS NOT NULL AND substr(s.start_dt, 1, 8) = d.d8))
JOIN slot_seg l ON l.slot_id = s.slot_id
JOIN seg g ON g.seg_id = l.seg_id AND g.del_yn = 'N' AND g.use_yn = 'Y'
LEFT JOIN slot_stb_model m ON m.slot_id = s.slot_id
LEFT JOIN stb_model sm ON sm.stb_type = m.stb_type
"""

_NEXT_DAY = """
WITH days AS (SELECT 1 AS k, '20240216090532' AS t, '20240216' AS d8),
f AS (""" + FANOUT + ")"

POLICY_MODEL_COUNTS = _NEXT_DAY + """
SELECT stb_model, count(*) AS documents, count(DISTINCT slot_id) AS slots FROM f GROUP BY stb_model
"""

SEGMENT_POLICY_COUNTS = _NEXT_DAY + """
SELECT f.seg_id, max('seg_' || CAST(f.seg_id AS VARCHAR) || '_' || g.seg_name) AS seg, count(*) AS documents,
       count(DISTINCT f.slot_id) AS slots
FROM f JOIN seg g ON g.seg_id = f.seg_id GROUP BY f.seg_id
"""

SLOT_POLICY_FANOUT_OUTLIERS = _NEXT_DAY + """,
counted AS (SELECT slot_id, exposure_id, count(*) AS fanout FROM f GROUP BY slot_id, exposure_id),
linked AS (
  SELECT l.slot_id, count(*) AS segment_links FROM slot_seg l JOIN seg g ON g.seg_id = l.seg_id
  WHERE g.del_yn = 'N' AND g.use_yn = 'Y' GROUP BY l.slot_id)
SELECT * FROM (
  SELECT c.slot_id, c.exposure_id, n.segment_links, c.fanout // n.segment_links AS device_rows, c.fanout,
    quantile_disc(c.fanout, 0.5) OVER (PARTITION BY c.exposure_id) AS placement_median
  FROM counted c JOIN linked n ON n.slot_id = c.slot_id)
WHERE fanout > 5 * placement_median
"""

SNAPSHOT_VERSION_DIFF = """
WITH days AS (SELECT * FROM (VALUES (0, '20240215090532', '20240215'), (1, '20240216090532', '20240216'))
              AS v(k, t, d8)),
f AS (""" + FANOUT + """)
SELECT slot_id, seg_id, stb_model, count(*) FILTER (WHERE k = 0) AS old_n, count(*) FILTER (WHERE k = 1) AS new_n
FROM f GROUP BY slot_id, seg_id, stb_model HAVING count(*) FILTER (WHERE k = 0) <> count(*) FILTER (WHERE k = 1)
"""

# Existing documents of day 0 and day 1 of 2024-02-15 09:05:32; the fresh set (two hours later, day 1)
# replaces every document of its log_time, so day 0 stays and day 1 is the fresh build.
REPLACE_DAY_DOCUMENTS = """
WITH days AS (SELECT * FROM (VALUES (0, '20240215090532', '20240215'), (2, '20240216110532', '20240216'))
              AS v(k, t, d8)),
f AS (""" + FANOUT + """)
SELECT substr(d8, 1, 4) || '.' || substr(d8, 5, 2) || '.' || substr(d8, 7, 2) AS log_time, t AS nudge_date,
       slot_id, seg_id, coalesce(stb_model, '') AS stb_model
FROM f
"""

# Without ``txt``, which hand-worked rows test.
POLICY_ROWS_DATE_RANGE = """
WITH days AS (SELECT 0 AS k, strftime(d, '%Y%m%d') || '090532' AS t, strftime(d, '%Y%m%d') AS d8
              FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) r(d)),
f AS (""" + FANOUT + """)
SELECT substr(f.d8, 1, 4) || '.' || substr(f.d8, 5, 2) || '.' || substr(f.d8, 7, 2) AS log_time, f.slot_id,
  f.seg_id, f.stb_group, f.stb_model, f.exposure_id
FROM f
"""
