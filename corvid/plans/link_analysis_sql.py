"""DuckDB SQL stating the results of the link analysis jobs, used to test them."""

_PARSED = r"""
parsed AS (
  SELECT line_id, line,
         regexp_replace(regexp_extract(line, '(?s)<title>(.*?)</title>', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
         list_filter(list_transform(regexp_extract_all(line, '(?s)\[\[.*?\]\]'),
                                    lambda x: replace(replace(x, '[[', ''), ']]', '')),
                     lambda x: x <> '') AS links
  FROM wiki_pages
),
graph AS (
  SELECT title, list_sort(flatten(list(links))) AS links FROM parsed WHERE title <> '' GROUP BY title
),
edges AS (SELECT title AS src, len(links) AS out, unnest(links) AS dst FROM graph),
n AS (SELECT count(*) FILTER (WHERE length(line) >= 1) AS n FROM wiki_pages)"""


def _rounds(first: str, count: int) -> str:
    """CTEs r1..r<count> of PageRank rounds from the ranks CTE ``first`` (title, rank)."""
    parts = []
    prev = first
    for i in range(1, count + 1):
        parts.append(
            f"""r{i} AS (
  SELECT g.title, 0.15 + CAST(0.85 AS DOUBLE) * coalesce(m.mass, 0.0) AS rank
  FROM graph g LEFT JOIN (
    SELECT e.dst AS title, sum(p.rank / e.out) AS mass FROM edges e JOIN {prev} p ON p.title = e.src GROUP BY e.dst
  ) m USING (title)
)"""
        )
        prev = f"r{i}"
    return ",\n".join(parts)


PAGE_TITLES_SQL = "WITH" + _PARSED + "\nSELECT line_id, title FROM parsed WHERE title <> ''"

EXTRACT_LINKS_SQL = "WITH" + _PARSED + """
SELECT line_id, CAST(unnest(range(1, len(links) + 1)) AS INTEGER) AS ordinal, title, unnest(links) AS link
FROM parsed WHERE title <> ''"""

PAGE_COUNT_SQL = "WITH" + _PARSED + "\nSELECT CAST(n AS BIGINT) AS n FROM n"

LINK_GRAPH_SQL = "WITH" + _PARSED + "\nSELECT title, links FROM graph"

OUT_DEGREE_SQL = "WITH" + _PARSED + "\nSELECT title, CAST(len(links) AS BIGINT) AS out_degree FROM graph"

INITIAL_RANKS_SQL = "WITH" + _PARSED + "\nSELECT title, 1.0 / n.n AS rank FROM graph CROSS JOIN n"

RANK_CONTRIBUTIONS_SQL = "WITH" + _PARSED + "\nSELECT src, dst, (1.0 / n.n) / out AS share FROM edges CROSS JOIN n"

INCOMING_RANK_SQL = "WITH" + _PARSED + "\nSELECT dst AS title, sum((1.0 / n.n) / out) AS mass FROM edges CROSS JOIN n GROUP BY dst"

_START = ",\nr0 AS (SELECT title, 1.0 / n.n AS rank FROM graph CROSS JOIN n),\n"

PAGERANK_STEP_SQL = "WITH" + _PARSED + _START + _rounds("r0", 1) + "\nSELECT title, rank FROM r1"

PAGERANK_SQL = "WITH" + _PARSED + _START + _rounds("r0", 10) + """
SELECT title, rank, CAST(row_number() OVER (ORDER BY rank DESC, title COLLATE "C" ASC) AS INTEGER) AS position FROM r10"""

TOP_PAGES_SQL = "WITH" + _PARSED + _START + _rounds("r0", 10) + """
SELECT * FROM (
  SELECT title, rank, CAST(row_number() OVER (ORDER BY rank DESC, title COLLATE "C" ASC) AS INTEGER) AS position FROM r10)
WHERE position <= 100"""

PAGERANK_ITERATIONS_SQL = "WITH" + _PARSED + _START + _rounds("r0", 10) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS round, title, rank FROM r{i}" for i in range(1, 11)
)

DANGLING_LINKS_SQL = "WITH" + _PARSED + """
SELECT dst AS target, CAST(count(*) AS BIGINT) AS link_count, CAST(count(DISTINCT src) AS BIGINT) AS source_pages
FROM edges WHERE dst NOT IN (SELECT title FROM graph) GROUP BY dst"""

HTML_PAGE_TITLES_SQL = r"""
SELECT page_id, t AS title FROM (
  SELECT page_id,
         regexp_replace(regexp_extract(html, '(?s)<title>(.*?)</title>', 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
  FROM pages WHERE html IS NOT NULL)
WHERE t <> ''"""

_STATE = r"""
state AS (
  SELECT iteration,
         split_part(line, chr(9), 1) AS title,
         substr(line, strpos(line, chr(9)) + 1) AS rest
  FROM (SELECT DISTINCT iteration, line FROM rank_state) WHERE strpos(line, chr(9)) > 0
),
typed AS (
  SELECT iteration, title,
         regexp_replace(CASE WHEN strpos(rest, '#####') > 0 THEN substr(rest, 1, strpos(rest, '#####') - 1) ELSE rest END,
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS rank_text,
         CASE WHEN strpos(rest, '#####') > 0
              THEN list_filter(string_split(substr(rest, strpos(rest, '#####') + 5), '*#*#*#'), lambda x: x <> '')
              ELSE [] END AS links
  FROM state
),
parsed_state AS (
  SELECT iteration, title, links,
         CASE WHEN regexp_full_match(rank_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(rank_text, '[+-]?(NaN|Infinity)')
              THEN CAST(rank_text AS DOUBLE) ELSE 0.0 END AS rank
  FROM typed
)"""

RANK_STATE_PARSE_SQL = "WITH" + _STATE + "\nSELECT iteration, title, rank, links FROM parsed_state"

SORT_RANKS_SQL = "WITH" + _STATE + """
SELECT title, rank, CAST(row_number() OVER (ORDER BY rank DESC, title COLLATE "C" ASC) AS INTEGER) AS position
FROM parsed_state WHERE iteration = (SELECT max(iteration) FROM rank_state)"""


def _resume_sql(last: int) -> str:
    """PageRank resumed from stored round ``last`` up to round ten."""
    head = "WITH" + _STATE + f""",
graph AS (SELECT title, links FROM parsed_state WHERE iteration = {last}),
edges AS (SELECT title AS src, len(links) AS out, unnest(links) AS dst FROM graph),
r0 AS (SELECT title, rank FROM parsed_state WHERE iteration = {last}),
"""
    rounds = 10 - last
    final = f"r{rounds}" if rounds > 0 else "r0"
    body = _rounds("r0", rounds) if rounds > 0 else "unused AS (SELECT 1)"
    return head + body + f"""
SELECT title, rank, CAST(row_number() OVER (ORDER BY rank DESC, title COLLATE "C" ASC) AS INTEGER) AS position FROM {final}"""


# The stored states hold rounds 3 and 4, so a resumed run continues from round 4.
PAGERANK_RESUME_SQL = _resume_sql(4)

RANK_STATE_ROUND_TRIP_SQL = "WITH" + _PARSED + "\nSELECT title, 1.0 / n.n AS rank, links FROM graph CROSS JOIN n"

LINK_GRAPH_WITH_DEGREE_SQL = "WITH" + _PARSED + "\nSELECT title, links, CAST(len(links) AS BIGINT) AS out_degree FROM graph"


LINK_REPAIR_SQL = "WITH" + _PARSED + r"""
, broken AS (
  SELECT dst AS target, count(*) AS link_count,
         trim(regexp_replace(string_split(string_split(dst, '|')[1], '#')[1], '[ \t_]+', ' ', 'g'), ' []') AS meant
  FROM edges WHERE dst NOT IN (SELECT title FROM graph) GROUP BY dst
)
SELECT target, coalesce(min(title) FILTER (title = meant), min(title)) AS page, link_count
FROM broken LEFT JOIN graph ON lower(title[1]) = lower(meant[1]) AND title[2:] = meant[2:]
GROUP BY target, link_count"""


def _ranks_of_dumps(which: str) -> str:
    """The ten-round ranks of the dumps up to the last one, or before it."""
    rows = f"FROM (SELECT * FROM wiki_pages WHERE dump {which} (SELECT max(dump) FROM wiki_pages))"
    return "WITH" + _PARSED.replace("FROM wiki_pages", rows) + _START + _rounds("r0", 10) + " SELECT title, rank FROM r10"


RANK_CHANGES_SQL = f"""
SELECT title, b.rank AS rank_before, n.rank AS rank_now, n.rank / b.rank AS growth
FROM ({_ranks_of_dumps("<=")}) n LEFT JOIN ({_ranks_of_dumps("<")}) b USING (title)"""

WIKI_SEARCH_SQL = "WITH" + _PARSED + _START + _rounds("r0", 10) + r""",
words AS (
  SELECT title, unnest(string_split_regex(
           regexp_replace(regexp_replace(line, '<[^>]*>', chr(10), 'g'),
                          '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'),
           '[' || chr(13) || chr(10) || ']')) AS term
  FROM parsed WHERE title <> ''
),
counts AS (SELECT title, term, count(*) AS cnt FROM words WHERE term IN ('Portal', 'Category', 'List') GROUP BY ALL),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term)
SELECT title, sum((1 + log10(cnt)) * log10(1 + (SELECT count(*) FROM graph) // df)) AS score, any_value(rank) AS rank
FROM counts JOIN dfs USING (term) JOIN r10 USING (title) GROUP BY title"""
