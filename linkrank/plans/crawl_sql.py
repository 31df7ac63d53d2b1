"""Reference SQL (DuckDB dialect) for :mod:`linkrank.plans.crawl`, used as test oracles."""

from linkrank.plans.ranking_sql import NUMBERED_TITLES, PARSED_LINKS

# Title match key: NFC, no leading BOM, lower case, separators trimmed and collapsed.
_KEYS = NUMBERED_TITLES + r""",
keys AS (
  SELECT id, regexp_replace(regexp_replace(lower(regexp_replace(nfc_normalize(title), '^' || chr(65279), '')),
                                           '^[\s\p{Z}_]+|[\s\p{Z}_]+$', '', 'g'),
                            '[\s\p{Z}_]+', '_', 'g') AS key
  FROM titles
),
recs AS (SELECT DISTINCT ON (rec_id) * FROM link_records),
resolved AS (
  SELECT r.*,
         coalesce(r.dst_id, k.title_id) AS resolved_dst,
         CASE WHEN r.dst_id IS NOT NULL THEN 'crawler' WHEN k.title_id IS NOT NULL THEN 'title' END
           AS resolved_by
  FROM recs r LEFT JOIN (SELECT key, min(id) AS title_id FROM keys WHERE key <> '' GROUP BY key) k
    ON r.dst_id IS NULL
   AND k.key = regexp_replace(regexp_replace(lower(regexp_replace(nfc_normalize(r.target), '^' || chr(65279), '')),
                                             '^[\s\p{Z}_]+|[\s\p{Z}_]+$', '', 'g'),
                              '[\s\p{Z}_]+', '_', 'g')
)"""

CRAWL_RECORDS_DEDUP = """
SELECT DISTINCT ON (rec_id) rec_id, src_id, dst_id, target, anchor, pos, nofollow, seen_at, loaded_at, crawl
FROM link_records
"""

TITLE_KEYS = f"WITH {_KEYS} SELECT id, key FROM keys"

RESOLVE_LINK_TARGETS = f"WITH {_KEYS} SELECT rec_id, resolved_dst AS dst_id, resolved_by FROM resolved"

_CURRENT = _KEYS + """,
current AS (
  SELECT src_id, pos, rec_id, resolved_dst AS dst_id, nofollow, seen_at
  FROM resolved
  QUALIFY row_number() OVER (PARTITION BY src_id, pos ORDER BY seen_at DESC, rec_id DESC) = 1
)"""

CRAWL_CURRENT_LINKS = f"WITH {_CURRENT} SELECT src_id, pos, rec_id, dst_id, nofollow, seen_at FROM current"

CRAWL_RECORD_QUARANTINE = f"""WITH {_KEYS}
SELECT rec_id, target,
       CASE WHEN target IS NULL OR regexp_full_match(target, '[\\s\\p{{Z}}]*') THEN 'no_target'
            ELSE 'unresolved' END AS reason
FROM resolved WHERE resolved_dst IS NULL
"""

_CRAWL_LINES = _CURRENT + """,
clines AS (
  SELECT src_id AS src,
         CASE WHEN count(dst_id) = 0 THEN CAST(src_id AS VARCHAR) || ':'
              ELSE CAST(src_id AS VARCHAR) || ': ' ||
                   array_to_string(list(CAST(dst_id AS VARCHAR) ORDER BY pos) FILTER (WHERE dst_id IS NOT NULL), ' ')
         END AS value
  FROM current GROUP BY src_id
)"""

CRAWL_LINK_LINES = f"WITH {_CRAWL_LINES} SELECT src, value FROM clines"

CRAWL_TAXATION_TOP10 = f"""WITH RECURSIVE {_CRAWL_LINES},
parsed AS (
  SELECT src, CASE WHEN value LIKE '%: %'
                   THEN list_transform(string_split(split_part(value, ': ', 2), ' '), lambda t: CAST(t AS BIGINT))
                   ELSE []::BIGINT[] END AS dsts
  FROM clines
),
n AS (SELECT count(*) AS n FROM parsed),
e AS MATERIALIZED (
  SELECT src, unnest(dsts) AS dst, len(dsts) AS deg, 1 AS w FROM parsed
  UNION ALL SELECT src, src, 1, 0 FROM parsed
),
r(i, id, rank) AS (
  SELECT 0, src, 1.0::DOUBLE / (SELECT n FROM n) FROM parsed
  UNION ALL
  SELECT r.i + 1, e.dst,
         0.85::DOUBLE * sum(r.rank * e.w / e.deg) + (1.0::DOUBLE - 0.85::DOUBLE) / (SELECT n FROM n)
  FROM r JOIN e ON r.id = e.src WHERE r.i < 25 GROUP BY r.i, e.dst
),
best AS (
  SELECT r.id, t.title, r.rank FROM r JOIN titles t ON r.id = t.id WHERE r.i = 25
  ORDER BY r.rank DESC, r.id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, title, rank FROM best
"""

LATE_CRAWL_RECORDS = """
WITH recs AS (SELECT DISTINCT ON (rec_id) * FROM link_records)
SELECT crawl, CAST(count(*) AS BIGINT) AS records,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(seen_at) > 3600000000) AS BIGINT) AS late,
       CAST(floor(max(epoch_us(loaded_at) - epoch_us(seen_at)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM recs GROUP BY crawl
"""

ANCHOR_TERMS = f"""WITH {_KEYS},
words AS (
  SELECT resolved_dst AS dst_id, unnest(regexp_split_to_array(lower(anchor), '[^\\p{{L}}\\p{{Nd}}]+')) AS term
  FROM resolved WHERE resolved_dst IS NOT NULL AND anchor IS NOT NULL
),
counts AS (SELECT dst_id, term, count(*) AS uses FROM words WHERE term <> '' GROUP BY dst_id, term),
ranked AS (
  SELECT dst_id, CAST(row_number() OVER (PARTITION BY dst_id ORDER BY uses DESC, term) AS INTEGER) AS position,
         term, CAST(uses AS BIGINT) AS uses
  FROM counts
)
SELECT * FROM ranked WHERE position <= 5
"""

DAILY_NEW_LINKS = f"""WITH {_KEYS},
first AS (SELECT src_id, resolved_dst, min(seen_at) AS f FROM resolved WHERE resolved_dst IS NOT NULL GROUP BY 1, 2)
SELECT CAST(timezone('UTC', f) AS DATE) AS day, CAST(count(*) AS BIGINT) AS new_links FROM first GROUP BY 1
"""

DAILY_CHANGE_COUNTS = """
WITH ch AS (SELECT DISTINCT ON (change_id) * FROM link_changes)
SELECT CAST(timezone('UTC', changed_at) AS DATE) AS day, op, CAST(count(*) AS BIGINT) AS changes,
       CAST(count(DISTINCT src_id) AS BIGINT) AS pages, CAST(coalesce(sum(coalesce(len(dsts), 0)), 0) AS BIGINT) AS entries
FROM ch GROUP BY 1, 2
"""

LATEST_SPAM_FLAGS = """
SELECT page_id, spam, judged_at, flag_id,
       CAST(count(*) OVER (PARTITION BY page_id) AS BIGINT) AS judgements
FROM page_flags
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY judged_at DESC, flag_id DESC) = 1
"""

_MERGED = PARSED_LINKS + """,
ch AS (SELECT DISTINCT ON (change_id) * FROM link_changes),
latest AS (
  SELECT src_id, op, dsts FROM ch
  QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
  SELECT src, dsts FROM parsed WHERE src NOT IN (SELECT src_id FROM latest)
  UNION ALL
  SELECT src_id, coalesce(dsts, []::BIGINT[]) FROM latest WHERE op = 'put'
)"""

LINK_CHANGES_MERGE = f"WITH {_MERGED} SELECT src, dsts FROM merged"

RERANK_AFTER_CHANGES = f"""WITH RECURSIVE {_MERGED},
n AS (SELECT count(*) AS n FROM merged),
e AS MATERIALIZED (
  SELECT src, unnest(dsts) AS dst, len(dsts) AS deg, 1 AS w FROM merged
  UNION ALL SELECT src, src, 1, 0 FROM merged
),
r(i, id, rank) AS (
  SELECT 0, src, 1.0::DOUBLE / (SELECT n FROM n) FROM merged
  UNION ALL
  SELECT r.i + 1, e.dst,
         0.85::DOUBLE * sum(r.rank * e.w / e.deg) + (1.0::DOUBLE - 0.85::DOUBLE) / (SELECT n FROM n)
  FROM r JOIN e ON r.id = e.src WHERE r.i < 25 GROUP BY r.i, e.dst
)
SELECT id, rank FROM r WHERE i = 25
"""

LINK_LIST_HISTORY = f"""WITH {PARSED_LINKS},
counted AS (
  SELECT DISTINCT src_id AS src, changed_at, op, dsts FROM link_changes
  QUALIFY rank() OVER (PARTITION BY src_id, changed_at ORDER BY change_id DESC) = 1
),
ended AS (SELECT *, lead(changed_at) OVER (PARTITION BY src ORDER BY changed_at) AS valid_to FROM counted)
SELECT src, dsts, CAST(NULL AS TIMESTAMP) AS valid_from, (SELECT min(changed_at) FROM counted c WHERE c.src = l.src) AS valid_to
FROM parsed l
UNION ALL SELECT src, coalesce(dsts, []), changed_at, valid_to FROM ended WHERE op = 'put'
"""
