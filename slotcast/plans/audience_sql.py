"""Reference SQL (DuckDB) for the audience queries: eligibility of device profiles for the day's
active slots (as_of 2024-02-15 09:05:32, day 1) and segment coverage, export and overlap."""

from slotcast.plans.profiles_sql import DEVICE_PROFILES
from slotcast.plans.slots_sql import ACTIVE_CTE

_PROFILES_CTE = "prof AS (" + DEVICE_PROFILES + "),\n"

_TARGETS = """targets AS (
  SELECT DISTINCT a.slot_id, CAST(l.seg_id AS VARCHAR) AS tok, e.menu_id
  FROM active a JOIN slot_seg l ON l.slot_id = a.slot_id
  JOIN seg g ON g.seg_id = l.seg_id AND g.del_yn = 'N' AND g.use_yn = 'Y'
  LEFT JOIN exposure e ON e.exposure_id = a.exposure_id),
matched AS (
  SELECT DISTINCT p.stb_id, t.slot_id, t.menu_id,
    coalesce(list_contains(p.exclude_menu_ids, t.menu_id), false) AS blocked
  FROM prof p, unnest(p.seg_ids) AS u(tok), targets t
  WHERE t.tok = u.tok AND p.exclude_all_yn <> 'Y')
"""

AUDIENCE_CTE = ACTIVE_CTE + ",\n" + _PROFILES_CTE + _TARGETS

DEVICE_SLOT_ELIGIBILITY = AUDIENCE_CTE + "SELECT DISTINCT stb_id, slot_id FROM matched WHERE NOT blocked"

DEVICE_ELIGIBLE_SLOT_COUNTS = AUDIENCE_CTE + """
SELECT stb_id, count(DISTINCT slot_id) AS slots FROM matched WHERE NOT blocked GROUP BY stb_id
"""

SLOT_AUDIENCE_REACH = AUDIENCE_CTE + """
SELECT t.slot_id, (SELECT count(DISTINCT m.stb_id) FROM matched m WHERE m.slot_id = t.slot_id AND NOT m.blocked)
  AS devices
FROM (SELECT DISTINCT slot_id FROM targets) t
"""

MENU_OPT_OUT_LOSS = AUDIENCE_CTE + """
SELECT a.slot_id, e.menu_id,
  (SELECT count(DISTINCT m.stb_id) FROM matched m WHERE m.slot_id = a.slot_id AND m.blocked) AS lost
FROM active a JOIN exposure e ON e.exposure_id = a.exposure_id WHERE e.menu_id IS NOT NULL
"""

SEGMENT_COVERAGE = ACTIVE_CTE + ",\n" + _PROFILES_CTE + """
toks AS (SELECT DISTINCT stb_id, unnest(seg_ids) AS tok FROM prof)
SELECT g.seg_id,
  (SELECT count(DISTINCT l.slot_id) FROM slot_seg l JOIN active a ON a.slot_id = l.slot_id WHERE l.seg_id = g.seg_id)
    AS slots,
  (SELECT count(*) FROM toks t WHERE t.tok = CAST(g.seg_id AS VARCHAR)) AS devices
FROM seg g WHERE g.del_yn = 'N' AND g.use_yn = 'Y'
"""

SEGMENT_AUDIENCE_EXPORT = "WITH " + _PROFILES_CTE + """
toks AS (SELECT DISTINCT stb_id, unnest(seg_ids) AS tok FROM prof WHERE exclude_all_yn <> 'Y')
SELECT DISTINCT g.seg_id, t.stb_id FROM seg g JOIN toks t ON t.tok = CAST(g.seg_id AS VARCHAR)
WHERE g.del_yn = 'N' AND g.use_yn = 'Y'
"""

SEGMENT_PAIR_OVERLAP = ("WITH t AS (SELECT DISTINCT stb_id, unnest(seg_ids) AS tok FROM (" + DEVICE_PROFILES + "))\n" + """
SELECT a.tok AS seg_a, b.tok AS seg_b, count(*) AS devices
FROM t a JOIN t b ON a.stb_id = b.stb_id AND a.tok < b.tok
WHERE a.tok <> '' AND b.tok <> ''
GROUP BY a.tok, b.tok
""")
