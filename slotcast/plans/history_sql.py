"""Reference SQL (DuckDB) for the history copies and date-range queries, at the default parameters:
as_of 2024-02-15 09:05:32 with day 1 (save_date 20240216) for one day, and 2024-01-01 to 2024-03-31
at 09:05:32, day 0, for ranges."""

from slotcast.plans.slots_sql import ACTIVE_CTE

SLOT_COLUMNS_SQL = ("slot_id, slot_idx, start_dt, end_dt, exposure_id, nudge_id, suggest_id, icon_id, set_slot_cnt, "
                    "service_id, text_id, manual_text, ext_info, once_yn, all_stb_mdl_yn, apply_user_id, apply_dt, "
                    "file_name, file_saved_name")

SLOT_HISTORY = ACTIVE_CTE + f"SELECT '20240216' AS save_date, {SLOT_COLUMNS_SQL} FROM active"

SLOT_SEGMENT_HISTORY = ACTIVE_CTE + """
SELECT '20240216' AS save_date, l.slot_id, l.seg_id FROM slot_seg l WHERE l.slot_id IN (SELECT slot_id FROM active)
"""

SLOT_MODEL_HISTORY = ACTIVE_CTE + """
SELECT '20240216' AS save_date, l.slot_id, l.stb_type FROM slot_stb_model l
WHERE l.slot_id IN (SELECT slot_id FROM active)
"""

HISTORY_DAY_COUNTS = ACTIVE_CTE + """
SELECT 'slot_hist' AS "table", '20240216' AS save_date, count(*) AS "rows" FROM active
UNION ALL SELECT 'slot_seg_hist', '20240216', count(*) FROM slot_seg WHERE slot_id IN (SELECT slot_id FROM active)
UNION ALL SELECT 'slot_model_hist', '20240216', count(*) FROM slot_stb_model WHERE slot_id IN (SELECT slot_id FROM active)
"""

HISTORY_DAY_DIFF = """
WITH days AS (SELECT * FROM (VALUES ('A', '20240215090532', '20240215'), ('B', '20240216090532', '20240216'))
              AS v(k, t, d8)),
saved AS (
  SELECT s.slot_id, s.start_dt, s.end_dt, d.k FROM slot s, days d
  WHERE s.start_dt IS NOT NULL AND (
    (d.d8 || '000000' >= s.start_dt AND d.d8 || '000000' <= coalesce(s.end_dt, s.start_dt))
    OR (s.start_dt >= d.d8 || '000000' AND s.start_dt <= d.d8 || '235959' AND d.t < coalesce(s.end_dt, s.start_dt))
    OR (s.nudge_id = '14' AND regexp_full_match(s.start_dt, '[0-9]{14}')
        AND try_strptime(s.start_dt, '%Y%m%d%H%M%S') IS NOT NULL AND substr(s.start_dt, 1, 8) = d.d8)))
SELECT slot_id, CASE WHEN max(k) = 'B' THEN 'added' ELSE 'removed' END AS change, max(start_dt) AS start_dt,
       max(end_dt) AS end_dt
FROM saved GROUP BY slot_id HAVING count(*) = 1
"""

# Every (slot, date of the range) on which the slot is active.
RANGE_CTE = """
WITH dates AS (SELECT strftime(d, '%Y%m%d') AS d8 FROM range(DATE '2024-01-01', DATE '2024-04-01', INTERVAL 1 DAY) t(d)),
active_d AS (
  SELECT s.*, d.d8 AS save_date FROM slot s, dates d
  WHERE s.start_dt IS NOT NULL AND (
    (d.d8 || '000000' >= s.start_dt AND d.d8 || '000000' <= coalesce(s.end_dt, s.start_dt))
    OR (s.start_dt >= d.d8 || '000000' AND s.start_dt <= d.d8 || '235959'
        AND d.d8 || '090532' < coalesce(s.end_dt, s.start_dt))
    OR (s.nudge_id = '14' AND regexp_full_match(s.start_dt, '[0-9]{14}')
        AND try_strptime(s.start_dt, '%Y%m%d%H%M%S') IS NOT NULL AND substr(s.start_dt, 1, 8) = d.d8)))
"""

HISTORY_BACKFILL_RANGE = RANGE_CTE + "SELECT save_date, slot_id, start_dt, end_dt, nudge_id FROM active_d"

SLOT_ACTIVE_DAYS = RANGE_CTE + """
SELECT slot_id, CAST(count(*) AS INT) AS days, min(save_date) AS first_date, max(save_date) AS last_date
FROM active_d GROUP BY slot_id
"""

EXPOSURE_DAILY_LOAD = RANGE_CTE + """
SELECT save_date, exposure_id, count(*) AS active_slots, count(DISTINCT slot_idx) AS positions,
       max(set_slot_cnt) AS capacity
FROM active_d GROUP BY save_date, exposure_id
"""

HISTORY_SLOT_RUNS = RANGE_CTE + """,
numbered AS (
  SELECT slot_id, save_date,
    date_diff('day', DATE '1970-01-01', strptime(save_date, '%Y%m%d')::DATE)
      - row_number() OVER (PARTITION BY slot_id ORDER BY save_date) AS island
  FROM active_d)
SELECT slot_id, min(save_date) AS first_date, max(save_date) AS last_date, CAST(count(*) AS INT) AS days
FROM numbered GROUP BY slot_id, island
"""

ACTIVE_SLOT_DAILY_COUNTS = RANGE_CTE + """,
fan AS (
  SELECT s.slot_id,
    (SELECT count(*) FROM slot_seg l WHERE l.slot_id = s.slot_id) AS seg_links,
    (SELECT count(*) FROM slot_stb_model m WHERE m.slot_id = s.slot_id) AS model_links,
    (SELECT count(*) FROM slot_seg l JOIN seg g ON g.seg_id = l.seg_id AND g.del_yn = 'N' AND g.use_yn = 'Y'
     WHERE l.slot_id = s.slot_id)
    * (SELECT count(*) FROM (SELECT s.slot_id AS sid) x LEFT JOIN slot_stb_model m ON m.slot_id = x.sid
       LEFT JOIN stb_model sm ON sm.stb_type = m.stb_type) AS policy_rows
  FROM slot s)
SELECT d.d8 AS save_date, count(a.slot_id) AS active_slots, coalesce(sum(f.seg_links), 0) AS segment_links,
       coalesce(sum(f.model_links), 0) AS model_links, coalesce(sum(f.policy_rows), 0) AS policy_rows
FROM dates d LEFT JOIN active_d a ON a.save_date = d.d8 LEFT JOIN fan f ON f.slot_id = a.slot_id
GROUP BY d.d8
"""

# Metrics of a first nightly run into empty history tables.
DAILY_POLICY_RUN_METRICS = ACTIVE_CTE + """,
rows AS (SELECT count(*) AS n FROM active a JOIN slot_seg l ON l.slot_id = a.slot_id
         JOIN seg g ON g.seg_id = l.seg_id AND g.del_yn = 'N' AND g.use_yn = 'Y'
         LEFT JOIN slot_stb_model m ON m.slot_id = a.slot_id LEFT JOIN stb_model sm ON sm.stb_type = m.stb_type)
SELECT 'selected' AS metric, n FROM rows
UNION ALL SELECT 'written', n FROM rows
UNION ALL SELECT 'slot_hist_deleted', 0
UNION ALL SELECT 'slot_hist_inserted', count(*) FROM active
UNION ALL SELECT 'slot_seg_hist_deleted', 0
UNION ALL SELECT 'slot_seg_hist_inserted', count(*) FROM slot_seg WHERE slot_id IN (SELECT slot_id FROM active)
UNION ALL SELECT 'slot_model_hist_deleted', 0
UNION ALL SELECT 'slot_model_hist_inserted', count(*) FROM slot_stb_model WHERE slot_id IN (SELECT slot_id FROM active)
"""
