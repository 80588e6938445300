"""Reference SQL (DuckDB) for device profiles and the queries built on them, at as_of
2024-02-15 09:05:32 (service_day 2024.02.15.090532) and day 1 where a day matters."""

LATEST_DEVICE_ROWS = """
SELECT stb_id, exclude_all_yn, seg_ids, exclude_menu_ids, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY stb_id ORDER BY load_seq DESC) AS rn FROM stb_info) WHERE rn = 1
"""

PROFILE_SELECT = """
SELECT stb_id, coalesce(exclude_all_yn, 'N') AS exclude_all_yn, '2024.02.15.090532' AS service_day,
  coalesce(string_split(seg_ids, ','), []::VARCHAR[]) AS seg_ids,
  coalesce(string_split(exclude_menu_ids, ','), []::VARCHAR[]) AS exclude_menu_ids, load_seq
"""

DEVICE_PROFILES_WITH_SEQ = PROFILE_SELECT + "FROM (" + LATEST_DEVICE_ROWS + ")"

DEVICE_PROFILES = ("SELECT stb_id, exclude_all_yn, service_day, seg_ids, exclude_menu_ids FROM ("
                   + DEVICE_PROFILES_WITH_SEQ + ")")

DEVICE_DUPLICATE_REPORT = """
SELECT stb_id, count(*) AS loads,
  (SELECT count(*) FROM (SELECT DISTINCT exclude_all_yn, seg_ids, exclude_menu_ids FROM stb_info x
                         WHERE x.stb_id = s.stb_id)) AS variants,
  min(load_seq) AS first_seq, max(load_seq) AS last_seq
FROM stb_info s GROUP BY stb_id HAVING count(*) >= 2
"""

SEGMENT_DEVICE_COUNTS = ("SELECT seg_token, count(*) AS devices FROM (SELECT DISTINCT stb_id, unnest(seg_ids) AS seg_token "
                         "FROM (" + DEVICE_PROFILES + ")) GROUP BY seg_token")

MENU_OPT_OUT_COUNTS = ("SELECT menu_id, count(*) AS devices FROM (SELECT DISTINCT stb_id, unnest(exclude_menu_ids) "
                       "AS menu_id FROM (" + DEVICE_PROFILES + ")) GROUP BY menu_id")

_SPLIT = """(SELECT load_seq FROM (SELECT load_seq, row_number() OVER (ORDER BY load_seq) AS rn,
                                  count(*) OVER () AS n FROM stb_info) WHERE rn = (n + 1) // 2)"""

_OLD_PROFILES = (PROFILE_SELECT + "FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY stb_id ORDER BY "
                 "load_seq DESC) AS rn FROM stb_info WHERE load_seq < " + _SPLIT + ") WHERE rn = 1)")

DEVICE_PROFILE_DIFF = ("WITH o AS (" + _OLD_PROFILES + "), n AS (" + DEVICE_PROFILES_WITH_SEQ + ")\n" + """
SELECT n.stb_id, CASE WHEN o.stb_id IS NULL THEN 'added' ELSE 'changed' END AS change
FROM n LEFT JOIN o ON o.stb_id = n.stb_id
WHERE o.stb_id IS NULL OR o.exclude_all_yn <> n.exclude_all_yn OR o.seg_ids <> n.seg_ids
   OR o.exclude_menu_ids <> n.exclude_menu_ids
""")

SEGMENT_CHURN = ("WITH o AS (SELECT DISTINCT stb_id, unnest(seg_ids) AS tok FROM (" + _OLD_PROFILES + ")), "
                 "n AS (SELECT DISTINCT stb_id, unnest(seg_ids) AS tok FROM (" + DEVICE_PROFILES + "))\n" + """
SELECT tok AS seg_token, count(*) FILTER (WHERE side = 'new') AS gained, count(*) FILTER (WHERE side = 'old') AS lost
FROM (SELECT stb_id, tok, 'new' AS side FROM n WHERE tok <> ''
        AND NOT EXISTS (SELECT 1 FROM o WHERE o.stb_id = n.stb_id AND o.tok = n.tok)
      UNION ALL
      SELECT stb_id, tok, 'old' FROM o WHERE tok <> ''
        AND NOT EXISTS (SELECT 1 FROM n WHERE n.stb_id = o.stb_id AND n.tok = o.tok))
GROUP BY tok
""")

DEVICE_PROFILE_VERSIONS = """
WITH loads AS (""" + PROFILE_SELECT + """ FROM stb_info),
marked AS (
  SELECT *, lag((exclude_all_yn, seg_ids, exclude_menu_ids)) OVER w IS DISTINCT FROM
            (exclude_all_yn, seg_ids, exclude_menu_ids) AS starts
  FROM loads WINDOW w AS (PARTITION BY stb_id ORDER BY load_seq)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY stb_id ORDER BY load_seq) AS version FROM marked),
runs AS (
  SELECT stb_id, version, min(load_seq) AS from_seq, count(*) AS loads, first(exclude_all_yn) AS exclude_all_yn,
         first(seg_ids) AS seg_ids, first(exclude_menu_ids) AS exclude_menu_ids
  FROM numbered GROUP BY stb_id, version)
SELECT *, lead(from_seq) OVER (PARTITION BY stb_id ORDER BY version) AS to_seq FROM runs
"""
