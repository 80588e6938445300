"""Reference SQL (DuckDB) for the planning queries, at their default parameters."""

from slotcast.plans.audience_sql import AUDIENCE_CTE

DEVICE_PROMPT_PLAN = AUDIENCE_CTE + """,
capacity AS (
  SELECT s.exposure_id, max(s.set_slot_cnt) AS allowed FROM slot s JOIN active a ON a.slot_id = s.slot_id
  GROUP BY s.exposure_id),
ordered AS (
  SELECT m.stb_id, s.exposure_id, m.slot_id, c.allowed, row_number() OVER (
    PARTITION BY m.stb_id, s.exposure_id ORDER BY s.slot_idx NULLS LAST, m.slot_id) AS position
  FROM (SELECT DISTINCT stb_id, slot_id FROM matched WHERE NOT blocked) m
  JOIN slot s ON s.slot_id = m.slot_id JOIN capacity c ON c.exposure_id = s.exposure_id)
SELECT stb_id, exposure_id, position, slot_id FROM ordered WHERE position <= allowed
"""

SEGMENT_RETIREMENT_IMPACT = AUDIENCE_CTE + """,
reached AS (
  SELECT DISTINCT p.stb_id, t.tok FROM prof p, unnest(p.seg_ids) AS u(tok), targets t
  WHERE t.tok = u.tok AND p.exclude_all_yn <> 'Y' AND NOT coalesce(list_contains(p.exclude_menu_ids, t.menu_id), false)),
sole_slots AS (SELECT slot_id, min(tok) AS tok FROM targets GROUP BY slot_id HAVING count(DISTINCT tok) = 1),
sole_devices AS (SELECT stb_id, min(tok) AS tok FROM reached GROUP BY stb_id HAVING count(*) = 1)
SELECT g.seg_id,
  (SELECT count(*) FROM sole_slots s WHERE s.tok = CAST(g.seg_id AS VARCHAR)) AS slots_dropped,
  (SELECT count(*) FROM sole_devices d WHERE d.tok = CAST(g.seg_id AS VARCHAR)) AS devices_lost
FROM seg g WHERE g.del_yn = 'N' AND g.use_yn = 'Y'
"""
