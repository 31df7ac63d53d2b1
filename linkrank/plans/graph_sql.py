"""Reference SQL (DuckDB dialect) for :mod:`linkrank.plans.graph`, used as test oracles."""

from linkrank.plans.ranking_sql import NUMBERED_TITLES, PARSED_LINKS

_BASE = f"""WITH {PARSED_LINKS}, {NUMBERED_TITLES},
ent AS (SELECT src, unnest(dsts) AS dst FROM parsed),
srcs AS (SELECT DISTINCT src AS id FROM parsed),
dsts AS (SELECT DISTINCT dst AS id FROM ent),
pages AS (SELECT id FROM srcs UNION SELECT id FROM dsts)
"""

IN_DEGREE = _BASE + """
SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_links, CAST(count(DISTINCT src) AS BIGINT) AS in_pages
FROM ent GROUP BY dst
"""

OUT_DEGREE = _BASE + """,
per_line AS (SELECT src AS id, count(*) AS lines, sum(len(dsts)) AS out_links FROM parsed GROUP BY src),
per_dst AS (SELECT src AS id, count(DISTINCT dst) AS out_pages FROM ent GROUP BY src)
SELECT p.id, CAST(p.lines AS BIGINT) AS lines, CAST(p.out_links AS BIGINT) AS out_links,
       CAST(coalesce(d.out_pages, 0) AS BIGINT) AS out_pages
FROM per_line p LEFT JOIN per_dst d ON p.id = d.id
"""

DEGREE_HISTOGRAM = _BASE + """,
outd AS (SELECT src AS id, sum(len(dsts)) AS d FROM parsed GROUP BY src),
ind AS (SELECT dst AS id, count(*) AS d FROM ent GROUP BY dst)
SELECT 'out' AS kind, CAST(coalesce(o.d, 0) AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS pages
FROM pages LEFT JOIN outd o ON pages.id = o.id GROUP BY 2
UNION ALL
SELECT 'in', CAST(coalesce(i.d, 0) AS BIGINT), CAST(count(*) AS BIGINT)
FROM pages LEFT JOIN ind i ON pages.id = i.id GROUP BY 2
"""

DEAD_END_PAGES = _BASE + """
SELECT d.id, t.title FROM
  (SELECT src AS id FROM parsed GROUP BY src HAVING sum(len(dsts)) = 0) d
LEFT JOIN titles t ON d.id = t.id
"""

DESTINATION_ONLY_PAGES = _BASE + """
SELECT e.id, e.in_links, t.title FROM
  (SELECT dst AS id, CAST(count(*) AS BIGINT) AS in_links FROM ent
   WHERE dst NOT IN (SELECT id FROM srcs) GROUP BY dst) e
LEFT JOIN titles t ON e.id = t.id
"""

PAGES_WITHOUT_INLINKS = _BASE + """
SELECT s.id, t.title FROM srcs s LEFT JOIN titles t ON s.id = t.id
WHERE s.id NOT IN (SELECT id FROM dsts)
"""

UNTITLED_PAGES = _BASE + """
SELECT p.id, p.id IN (SELECT id FROM srcs) AS is_source
FROM pages p WHERE p.id NOT IN (SELECT id FROM titles)
"""

UNLINKED_TITLES = _BASE + """
SELECT id, title FROM titles WHERE id NOT IN (SELECT id FROM pages)
"""

SELF_LINKS = _BASE + """
SELECT src AS id, CAST(count(*) AS BIGINT) AS entries FROM ent WHERE src = dst GROUP BY src
"""

REPEATED_EDGES = _BASE + """
SELECT src, dst, CAST(count(*) AS BIGINT) AS times FROM ent GROUP BY src, dst HAVING count(*) >= 2
"""

REPEATED_SOURCE_LINES = _BASE + """
SELECT src AS id, CAST(count(*) AS BIGINT) AS lines,
       list(file || ':' || CAST(line AS VARCHAR) ORDER BY file, line) AS places
FROM parsed GROUP BY src HAVING count(*) >= 2
"""

RECIPROCAL_LINKS = _BASE + """,
pairs AS (SELECT DISTINCT src, dst FROM ent WHERE src <> dst)
SELECT p.src AS a, p.dst AS b FROM pairs p JOIN pairs q ON p.src = q.dst AND p.dst = q.src
WHERE p.src < p.dst
"""

DUPLICATE_TITLES = f"""WITH {NUMBERED_TITLES}
SELECT title, list(id ORDER BY id) AS ids, CAST(count(*) AS BIGINT) AS pages
FROM titles GROUP BY title HAVING count(*) >= 2
"""

TOP_INLINKED_PAGES = _BASE + """,
ind AS (SELECT dst AS id, count(*) AS in_links, count(DISTINCT src) AS in_pages FROM ent GROUP BY dst),
best AS (
  SELECT i.id, t.title, i.in_pages, i.in_links FROM ind i JOIN titles t ON i.id = t.id
  ORDER BY i.in_pages DESC, i.in_links DESC, i.id LIMIT 10
)
SELECT CAST(row_number() OVER (ORDER BY in_pages DESC, in_links DESC, id) AS INTEGER) AS position,
       id, title, CAST(in_pages AS BIGINT) AS in_pages, CAST(in_links AS BIGINT) AS in_links
FROM best
"""

GRAPH_SUMMARY = _BASE + r"""
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM parsed) AS lines,
  (SELECT CAST(count(*) AS BIGINT) FROM ent) AS entries,
  (SELECT CAST(count(*) AS BIGINT) FROM pages) AS pages,
  (SELECT CAST(count(*) AS BIGINT) FROM srcs) AS sources,
  (SELECT CAST(count(*) AS BIGINT) FROM parsed WHERE len(dsts) = 0) AS dead_end_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM dsts WHERE id NOT IN (SELECT id FROM srcs)) AS destination_only,
  (SELECT CAST(count(*) AS BIGINT) FROM srcs WHERE id NOT IN (SELECT id FROM dsts)) AS no_inlinks,
  (SELECT CAST(count(*) AS BIGINT) FROM ent WHERE src = dst) AS self_entries,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM ent GROUP BY src, dst HAVING count(*) >= 2)) AS repeated_pairs,
  (SELECT CAST(count(*) AS BIGINT) FROM (SELECT 1 FROM parsed GROUP BY src HAVING count(*) >= 2)) AS repeated_sources,
  (SELECT CAST(count(*) AS BIGINT) FROM titles) AS titles,
  (SELECT CAST(count(*) AS BIGINT) FROM pages WHERE id NOT IN (SELECT id FROM titles)) AS untitled,
  (SELECT CAST(count(*) AS BIGINT) FROM titles WHERE regexp_full_match(title, '[\s\p{Z}]*')) AS blank_titles
"""
