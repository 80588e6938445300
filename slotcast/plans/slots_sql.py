"""Reference SQL (DuckDB) for the slot-level queries, at the default parameters: as_of
2024-02-15 09:05:32 and day 1, so T = 20240216090532 and D = 20240216. Each statement reads the
source tables as views named after them and states what the query returns, independently of the
DataFrame plans; the tests compare both."""

# Target-day constants and the active-slot filter, as a CTE prefix.
ACTIVE_CTE = """
WITH p AS (SELECT '20240216090532' AS t, '20240216' AS d8, '20240216000000' AS ds, '20240216235959' AS de,
                  '2024.02.16' AS log_time),
active AS (
  SELECT s.* FROM slot s, p
  WHERE s.start_dt IS NOT NULL AND (
    (p.ds >= s.start_dt AND p.ds <= coalesce(s.end_dt, s.start_dt))
    OR (s.start_dt >= p.ds AND s.start_dt <= p.de AND p.t < coalesce(s.end_dt, s.start_dt))
    OR (s.nudge_id = '14' AND regexp_full_match(s.start_dt, '[0-9]{14}')
        AND try_strptime(s.start_dt, '%Y%m%d%H%M%S') IS NOT NULL AND substr(s.start_dt, 1, 8) = p.d8)))
"""

ACTIVE_SLOTS = ACTIVE_CTE + "SELECT slot_id FROM active"

ACTIVE_SLOT_BRANCHES = """
WITH p AS (SELECT '20240216090532' AS t, '20240216' AS d8, '20240216000000' AS ds, '20240216235959' AS de)
SELECT s.slot_id,
  coalesce(p.ds >= s.start_dt AND p.ds <= coalesce(s.end_dt, s.start_dt), false) AS covers_day_start,
  coalesce(s.start_dt >= p.ds AND s.start_dt <= p.de AND p.t < coalesce(s.end_dt, s.start_dt), false)
    AS starts_on_day_unexpired,
  coalesce(s.nudge_id = '14' AND regexp_full_match(s.start_dt, '[0-9]{14}')
    AND try_strptime(s.start_dt, '%Y%m%d%H%M%S') IS NOT NULL AND substr(s.start_dt, 1, 8) = p.d8, false)
    AS channel_on_day
FROM slot s, p
"""

ACTIVE_SEGMENTS = "SELECT seg_id, seg_name FROM seg WHERE del_yn = 'N' AND use_yn = 'Y'"

SEGMENT_SLOT_TARGETS = ACTIVE_CTE + """
SELECT l.seg_id, l.slot_id, 'seg_' || CAST(l.seg_id AS VARCHAR) || '_' || g.seg_name AS seg
FROM active a JOIN slot_seg l ON l.slot_id = a.slot_id
JOIN seg g ON g.seg_id = l.seg_id AND g.del_yn = 'N' AND g.use_yn = 'Y'
"""

SLOT_DEVICE_MODELS = ACTIVE_CTE + """
SELECT a.slot_id, m.stb_type AS stb_group, sm.model AS stb_model
FROM active a LEFT JOIN slot_stb_model m ON m.slot_id = a.slot_id
LEFT JOIN stb_model sm ON sm.stb_type = m.stb_type
"""

# Rendered text before list decoding; template text is JSON, to be compared parsed.
SLOT_TXT = """
WITH st AS (SELECT (SELECT value FROM system_setting WHERE name = 'base_color') AS base,
                   (SELECT value FROM system_setting WHERE name = 'acc_color') AS acc)
SELECT s.slot_id,
  CASE WHEN s.text_id IS NOT NULL THEN CAST(to_json([
      '<span style="color:' || st.base || '">' || nt.front_text || '</span><span style="color:' || st.acc
        || '"><b>',
      '</b></span><span style="color:' || st.base || '">' || nt.back_text || '</span>']) AS VARCHAR)
  ELSE replace(replace(s.manual_text, 'ㅴacc_colorㅴ', st.acc), 'ㅴbase_colorㅴ', st.base) END AS txt
FROM slot s CROSS JOIN st LEFT JOIN nudge_text nt ON nt.text_id = s.text_id
"""

UNREPLACED_PLACEHOLDERS = "SELECT slot_id, txt FROM (" + SLOT_TXT + ") WHERE txt IS NOT NULL AND contains(txt, 'ㅴ')"

CHANNEL_SLOT_SCHEDULE = """
SELECT slot_id, service_id, start_dt AS specific_time, end_dt FROM slot
WHERE nudge_id = '14' AND regexp_full_match(start_dt, '[0-9]{14}')
  AND try_strptime(start_dt, '%Y%m%d%H%M%S') IS NOT NULL AND substr(start_dt, 1, 8) = '20240216'
"""

TEMPLATE_USAGE = """
SELECT t.text_id, count(s.slot_id) AS slots
FROM nudge_text t LEFT JOIN slot s ON s.text_id = t.text_id GROUP BY t.text_id
"""

LATE_REGISTERED_SLOTS = """
SELECT slot_id, apply_user_id, start_dt, apply_dt,
  CAST(epoch(strptime(apply_dt, '%Y%m%d%H%M%S')) - epoch(strptime(start_dt, '%Y%m%d%H%M%S')) AS BIGINT) AS lag_seconds
FROM slot
WHERE regexp_full_match(start_dt, '[0-9]{14}') AND try_strptime(start_dt, '%Y%m%d%H%M%S') IS NOT NULL
  AND regexp_full_match(apply_dt, '[0-9]{14}') AND try_strptime(apply_dt, '%Y%m%d%H%M%S') IS NOT NULL
  AND apply_dt > start_dt
"""

APPROVER_DAILY_COUNTS = """
SELECT apply_user_id, substr(apply_dt, 1, 8) AS approve_date, count(*) AS slots FROM slot
WHERE regexp_full_match(apply_dt, '[0-9]{14}') AND try_strptime(apply_dt, '%Y%m%d%H%M%S') IS NOT NULL
GROUP BY 1, 2
"""

DROPPED_ACTIVE_SLOTS = ACTIVE_CTE + """
SELECT a.slot_id,
  CASE WHEN NOT EXISTS (SELECT 1 FROM slot_seg l WHERE l.slot_id = a.slot_id) THEN 'no_link'
       ELSE 'no_active_segment' END AS reason
FROM active a
WHERE NOT EXISTS (SELECT 1 FROM slot_seg l JOIN seg g ON g.seg_id = l.seg_id
                  WHERE l.slot_id = a.slot_id AND g.del_yn = 'N' AND g.use_yn = 'Y')
"""

DEVICE_GROUP_COVERAGE = ACTIVE_CTE + """,
types AS (SELECT stb_type FROM stb_model UNION SELECT stb_type FROM slot_stb_model)
SELECT t.stb_type,
  (SELECT count(DISTINCT model) FROM stb_model m WHERE m.stb_type IS NOT DISTINCT FROM t.stb_type) AS models,
  (SELECT count(DISTINCT l.slot_id) FROM slot_stb_model l JOIN active a ON a.slot_id = l.slot_id
   WHERE l.stb_type IS NOT DISTINCT FROM t.stb_type) AS slots
FROM types t
"""
