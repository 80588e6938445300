"""Reference SQL (DuckDB) for the link-table checks."""

DUPLICATE_LINK_REPORT = """
SELECT 'slot_seg' AS link, slot_id, CAST(seg_id AS VARCHAR) AS ref, count(*) AS copies
FROM slot_seg GROUP BY slot_id, seg_id HAVING count(*) >= 2
UNION ALL
SELECT 'slot_stb_model', slot_id, stb_type, count(*) FROM slot_stb_model GROUP BY slot_id, stb_type HAVING count(*) >= 2
"""

ORPHAN_LINK_REPORT = """
WITH sl AS (SELECT slot_id, seg_id, count(*) AS copies FROM slot_seg GROUP BY slot_id, seg_id),
gl AS (SELECT slot_id, stb_type, count(*) AS copies FROM slot_stb_model GROUP BY slot_id, stb_type)
SELECT 'slot_seg' AS link, slot_id, CAST(seg_id AS VARCHAR) AS ref, 'slot_missing' AS reason, copies FROM sl
  WHERE slot_id NOT IN (SELECT slot_id FROM slot)
UNION ALL
SELECT 'slot_seg', slot_id, CAST(seg_id AS VARCHAR), 'seg_missing', copies FROM sl
  WHERE seg_id NOT IN (SELECT seg_id FROM seg)
UNION ALL
SELECT 'slot_stb_model', slot_id, stb_type, 'slot_missing', copies FROM gl
  WHERE slot_id NOT IN (SELECT slot_id FROM slot)
UNION ALL
SELECT 'slot_stb_model', slot_id, stb_type, 'group_unmodelled', copies FROM gl
  WHERE stb_type IS NULL OR stb_type NOT IN (SELECT stb_type FROM stb_model)
"""
