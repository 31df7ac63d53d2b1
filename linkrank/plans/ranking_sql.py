"""Reference SQL (DuckDB dialect) for the ranking plans, used as test oracles.

Each constant computes, over views named like the input tables, what the
plan of the same name in :mod:`linkrank.plans.ranking` returns.  Iteration
is a recursive CTE with aggregation, which DuckDB allows.
"""

# Parsed link lines: source before the first ':', trimmed of U+0000-U+0020;
# destinations between the first and second ':', split on runs of white space.
PARSED_LINKS = r"""
parsed AS (
  SELECT file, line,
         CAST(regexp_replace(string_split(value, ':')[1],
                             '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS BIGINT) AS src,
         list_transform(
           list_filter(
             list_transform(
               regexp_split_to_array(coalesce(string_split(value, ':')[2], ''),
                                     '[ \t\n\x0B\f\r]+'),
               lambda t: regexp_replace(t, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')),
             lambda t: t <> ''),
           lambda t: CAST(t AS BIGINT)) AS dsts
  FROM link_lines
)"""

# Titles numbered by file, then line; a BOM on line 1 of a file is dropped.
NUMBERED_TITLES = r"""
titles AS (
  SELECT CAST(row_number() OVER (ORDER BY file, line) AS BIGINT) AS id,
         CASE WHEN line = 1 AND starts_with(value, chr(65279)) THEN substr(value, 2)
              ELSE value END AS title
  FROM title_lines
)"""

LOAD_LINK_LINES = f"""
WITH {PARSED_LINKS}
SELECT file, line, src, dsts FROM parsed
"""

LOAD_TITLE_LINES = f"""
WITH {NUMBERED_TITLES}
SELECT id, title FROM titles
"""

PAGE_COUNT = f"""
WITH {PARSED_LINKS}
SELECT CAST(count(*) AS BIGINT) AS n FROM parsed
"""

INITIAL_RANKS = f"""
WITH {PARSED_LINKS}
SELECT src AS id, 1.0::DOUBLE / (SELECT count(*) FROM parsed) AS rank FROM parsed
"""

LINK_EDGES = f"""
WITH {PARSED_LINKS}
SELECT file, line, CAST(generate_subscripts(dsts, 1) AS INTEGER) AS slot, src,
       unnest(dsts) AS dst, CAST(len(dsts) AS INTEGER) AS out_degree
FROM parsed
"""

LINK_CONTRIBUTIONS = f"""
WITH {PARSED_LINKS},
start AS (SELECT src AS id, 1.0::DOUBLE / (SELECT count(*) FROM parsed) AS rank FROM parsed),
edges AS (SELECT src, unnest(dsts) AS dst, len(dsts) AS deg FROM parsed)
SELECT e.dst AS id, s.rank / e.deg AS share FROM start s JOIN edges e ON s.id = e.src
"""

INCOMING_RANK = f"""
WITH {PARSED_LINKS},
start AS (SELECT src AS id, 1.0::DOUBLE / (SELECT count(*) FROM parsed) AS rank FROM parsed),
edges AS (SELECT src, unnest(dsts) AS dst, len(dsts) AS deg FROM parsed)
SELECT e.dst AS id, sum(s.rank / e.deg) AS c FROM start s JOIN edges e ON s.id = e.src
GROUP BY e.dst
"""

TAXATION_STEP = f"""
WITH {PARSED_LINKS},
n AS (SELECT count(*) AS n FROM parsed),
start AS (SELECT src AS id, 1.0::DOUBLE / (SELECT n FROM n) AS rank FROM parsed),
edges AS (SELECT src, unnest(dsts) AS dst, len(dsts) AS deg FROM parsed),
incoming AS (
  SELECT e.dst AS id, sum(s.rank / e.deg) AS c FROM start s JOIN edges e ON s.id = e.src
  GROUP BY e.dst
),
ids AS (SELECT src AS id FROM parsed UNION SELECT id FROM incoming)
SELECT ids.id, 0.85::DOUBLE * coalesce(incoming.c, 0.0)
               + (1.0::DOUBLE - 0.85::DOUBLE) / (SELECT n FROM n) AS rank
FROM ids LEFT JOIN incoming ON ids.id = incoming.id
"""

# 25 steps; the zero-weight self entry per line keeps every source in taxation.
_IDEAL_LOOP = """
e AS MATERIALIZED (SELECT src, unnest(dsts) AS dst, len(dsts) AS deg FROM parsed),
r(i, id, rank) AS (
  SELECT 0, src, 1.0::DOUBLE / (SELECT count(*) FROM parsed) FROM parsed
  UNION ALL
  SELECT r.i + 1, e.dst, sum(r.rank / e.deg)
  FROM r JOIN e ON r.id = e.src WHERE r.i < 25 GROUP BY r.i, e.dst
)"""

_TAXATION_LOOP = """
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
)"""

IDEAL_RANKS = f"""
WITH RECURSIVE {PARSED_LINKS}, {_IDEAL_LOOP}
SELECT id, rank FROM r WHERE i = 25
"""

TAXATION_RANKS = f"""
WITH RECURSIVE {PARSED_LINKS}, {_TAXATION_LOOP}
SELECT id, rank FROM r WHERE i = 25
"""

TITLED_RANKS = f"""
WITH RECURSIVE {PARSED_LINKS}, {NUMBERED_TITLES}, {_TAXATION_LOOP}
SELECT r.id, t.title, r.rank FROM r JOIN titles t ON r.id = t.id WHERE r.i = 25
"""

IDEAL_TOP_PAGES = f"""
WITH RECURSIVE {PARSED_LINKS}, {NUMBERED_TITLES}, {_IDEAL_LOOP},
best AS (
  SELECT r.id, t.title, r.rank FROM r JOIN titles t ON r.id = t.id WHERE r.i = 25
  ORDER BY r.rank DESC, r.id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY rank DESC, id) AS INTEGER) AS position, id, title, rank
FROM best
"""

TAXATION_TOP_PAGES = IDEAL_TOP_PAGES.replace(_IDEAL_LOOP, _TAXATION_LOOP)

LINKS_PREVIEW = f"""
WITH {PARSED_LINKS},
first AS (SELECT * FROM parsed ORDER BY src, file, line LIMIT 5)
SELECT CAST(row_number() OVER (ORDER BY src, file, line) AS INTEGER) AS position,
       'PageID ' || src || ' links: [' || array_to_string(list_transform(dsts, lambda d: CAST(d AS VARCHAR)), ', ') || ']'
         AS preview
FROM first
"""
