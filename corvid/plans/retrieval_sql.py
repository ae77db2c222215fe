"""DuckDB SQL stating the results of the text retrieval jobs, used to test them.

Each constant runs over views named after the input tables and returns the
same columns as the job of the same name.
"""

# The corpus: distinct lines of visible files, tagged with the base name.
_CORPUS = r"""
corpus AS (
  SELECT l.file_id, l.line_no, f.doc_id, l.line
  FROM (SELECT DISTINCT ON (file_id, line_no) file_id, line_no, line FROM corpus_lines) l
  JOIN (SELECT file_id, regexp_extract(path, '[^/]*$') AS doc_id FROM corpus_files) f USING (file_id)
  WHERE left(f.doc_id, 1) NOT IN ('.', '_')
),
n AS (
  SELECT count(DISTINCT regexp_extract(path, '[^/]*$')) AS n FROM corpus_files
  WHERE left(regexp_extract(path, '[^/]*$'), 1) NOT IN ('.', '_')
)"""

# Tokens: words isolated between newlines, then split at line breaks.
_TOKENS = r"""
toks AS (
  SELECT file_id, line_no, doc_id,
         list_filter(string_split_regex(
           regexp_replace(line, '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'),
           '[' || chr(13) || chr(10) || ']'), lambda x: x <> '') AS t
  FROM corpus
),
tokens AS (
  SELECT file_id, line_no, doc_id, unnest(t) AS term, unnest(range(1, len(t) + 1)) AS ordinal FROM toks
),
counts AS (
  SELECT term, doc_id, count(*) AS cnt FROM tokens GROUP BY term, doc_id
),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
tfidf AS (
  SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + (n.n // d.df)) AS tfidf
  FROM counts c JOIN dfs d USING (term) CROSS JOIN n
)"""

CORPUS_SIZE_SQL = "WITH" + _CORPUS + "\nSELECT CAST(n AS BIGINT) AS n FROM n"

CORPUS_DOCUMENTS_SQL = "WITH" + _CORPUS + "\nSELECT file_id, line_no, doc_id, line FROM corpus"

TOKENIZE_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT file_id, line_no, CAST(ordinal AS INTEGER) AS ordinal, doc_id, term FROM tokens"""

DOC_WORD_COUNT_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT term, doc_id, CAST(cnt AS BIGINT) AS cnt FROM counts"""

TERM_FREQUENCY_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT term, doc_id, 1 + log10(cnt) AS tf FROM counts"""

DOCUMENT_FREQUENCY_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT term, CAST(df AS BIGINT) AS df FROM dfs"""

INVERSE_DOCUMENT_FREQUENCY_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT term, CAST(df AS BIGINT) AS df, log10(1 + (n.n // df)) AS idf FROM dfs CROSS JOIN n"""

CORPUS_VOCABULARY_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT c.term, CAST(sum(c.cnt) AS BIGINT) AS total, CAST(count(*) AS BIGINT) AS df,
       log10(1 + (any_value(n.n) // count(*))) AS idf
FROM counts c CROSS JOIN n GROUP BY c.term"""

TFIDF_INDEX_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT term, doc_id, tfidf FROM tfidf"""

TFIDF_INDEX_PLAIN_IDF_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(CAST(n.n AS DOUBLE) / d.df) AS tfidf
FROM counts c JOIN dfs d USING (term) CROSS JOIN n"""

MATCH_TERMS_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT term, doc_id, tfidf FROM tfidf WHERE term IN ('the', 'que', 'des', 'Straße', '2026')"""

CORPUS_SEARCH_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT doc_id, sum(tfidf) AS score FROM tfidf
WHERE term IN ('the', 'que', 'des', 'Straße', '2026') GROUP BY doc_id"""

DOCUMENT_KEYWORDS_TOP5_SQL = "WITH" + _CORPUS + "," + _TOKENS + """
SELECT doc_id, term, tfidf, CAST(position AS INTEGER) AS position FROM (
  SELECT doc_id, term, tfidf,
         row_number() OVER (PARTITION BY doc_id ORDER BY tfidf DESC, term COLLATE "C" ASC) AS position
  FROM tfidf)
WHERE position <= 5"""

_REQUESTS = """
requests AS (
  SELECT DISTINCT request_id, unnest(list_distinct(terms)) AS term
  FROM (SELECT DISTINCT ON (request_id) request_id, terms FROM search_requests)
)"""

BATCH_SEARCH_SQL = "WITH" + _CORPUS + "," + _TOKENS + "," + _REQUESTS + """
SELECT r.request_id, t.doc_id, sum(t.tfidf) AS score
FROM requests r JOIN tfidf t USING (term) GROUP BY r.request_id, t.doc_id"""

BATCH_SEARCH_TOP10_SQL = "WITH" + _CORPUS + "," + _TOKENS + "," + _REQUESTS + """,
scores AS (
  SELECT r.request_id, t.doc_id, sum(t.tfidf) AS score
  FROM requests r JOIN tfidf t USING (term) GROUP BY r.request_id, t.doc_id
)
SELECT request_id, doc_id, score, CAST(position AS INTEGER) AS position FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id COLLATE "C" ASC) AS position
  FROM scores)
WHERE position <= 10"""

PHRASE_SEARCH_SQL = "WITH" + _CORPUS + "," + _TOKENS + "," + _REQUESTS + r""",
asked AS (
  SELECT DISTINCT request_id, list_filter(string_split_regex(
           regexp_replace(term, '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'),
           '[' || chr(13) || chr(10) || ']'), lambda x: x <> '') AS phrase
  FROM requests WHERE len(phrase) > 0
),
sizes AS (SELECT request_id, count(*) AS size FROM asked GROUP BY request_id),
hits AS (
  SELECT phrase, k.doc_id, count(*) AS hits
  FROM tokens k JOIN (SELECT DISTINCT phrase FROM asked) ON k.term = phrase[1] JOIN toks l USING (file_id, line_no)
  WHERE l.t[ordinal : ordinal + len(phrase) - 1] = phrase GROUP BY phrase, k.doc_id
)
SELECT request_id, doc_id, CAST(sum(hits) AS BIGINT) AS hits FROM asked JOIN hits USING (phrase) JOIN sizes USING (request_id)
GROUP BY request_id, doc_id, size HAVING count(*) = size"""

BATCH_SEARCH_BY_CLIENT_SQL = "WITH" + _CORPUS + "," + _TOKENS + "," + _REQUESTS + """,
matches AS (SELECT r.request_id, count(DISTINCT t.doc_id) AS n FROM requests r JOIN counts t USING (term) GROUP BY r.request_id)
SELECT client, count(*) AS requests, sum(coalesce(n, 0)) / count(*) AS mean_matches
FROM (SELECT DISTINCT ON (request_id) request_id, client FROM search_requests) LEFT JOIN matches USING (request_id) GROUP BY client"""

SEARCH_QUALITY_SQL = "WITH" + _CORPUS + "," + _TOKENS + "," + _REQUESTS + """,
judged AS (SELECT DISTINCT request_id, doc_id, relevant FROM relevance_judgments WHERE relevant IS NOT NULL),
scores AS (
  SELECT r.request_id, t.doc_id, round(sum(t.tfidf), 9) AS score FROM requests r JOIN tfidf t USING (term)
  WHERE r.request_id IN (SELECT request_id FROM judged) GROUP BY r.request_id, t.doc_id
),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY score DESC, doc_id COLLATE "C") <= 10),
found AS (
  SELECT request_id, count(*) AS returned, count(*) FILTER (relevant) AS found FROM best LEFT JOIN judged USING (request_id, doc_id) GROUP BY request_id
),
wanted AS (SELECT request_id, count(*) FILTER (relevant) AS relevant FROM judged GROUP BY request_id)
SELECT request_id, coalesce(returned, 0)::INT AS returned, coalesce(found, 0)::INT AS relevant_found, coalesce(found, 0) / 10 AS precision_at_10,
       CASE WHEN relevant > 0 THEN coalesce(found, 0) / relevant END AS recall_at_10
FROM wanted LEFT JOIN found USING (request_id) WHERE request_id IN (SELECT request_id FROM search_requests)"""

SIMILAR_DOCUMENTS_SQL = "WITH" + _CORPUS + "," + _TOKENS + """,
lengths AS (SELECT doc_id, sqrt(sum(tfidf * tfidf)) AS length FROM tfidf GROUP BY doc_id)
SELECT o.doc_id, sum(o.tfidf * g.tfidf) / any_value(lo.length) / any_value(lg.length) AS similarity
FROM tfidf o JOIN tfidf g USING (term) JOIN lengths lo ON lo.doc_id = o.doc_id JOIN lengths lg ON lg.doc_id = g.doc_id
WHERE g.doc_id = 'all-proceedings.txt' AND o.doc_id <> g.doc_id GROUP BY o.doc_id"""

# Stored index lines: TERM#####DOC<TAB>VALUE, TERM longest, lenient value.
_SAVED = r"""
saved AS (
  SELECT shard,
         regexp_extract(line, '(?s)^(.*)#####([^\t]*)\t([^\t]*)$', 1) AS term,
         regexp_extract(line, '(?s)^(.*)#####([^\t]*)\t([^\t]*)$', 2) AS doc_id,
         regexp_replace(regexp_extract(line, '(?s)^(.*)#####([^\t]*)\t([^\t]*)$', 3),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS v
  FROM saved_index WHERE regexp_matches(line, '(?s)^(.*)#####([^\t]*)\t([^\t]*)$')
),
parsed AS (
  SELECT shard, term, doc_id,
         CASE WHEN regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                OR regexp_full_match(v, '[+-]?(NaN|Infinity)')
              THEN CAST(v AS DOUBLE) ELSE 0.0 END AS value
  FROM saved
)"""

SAVED_INDEX_PARSE_SQL = "WITH" + _SAVED + "\nSELECT shard, term, doc_id, value FROM parsed"

KEYWORD_SEARCH_SQL = "WITH" + _SAVED + """
SELECT doc_id, sum(value) AS score FROM parsed
WHERE term IN ('the', 'que', 'des', 'Straße', '2026') GROUP BY doc_id"""

SEARCH_SCORES_EXPORT_SQL = "WITH" + _SAVED + """,
scores AS (
  SELECT doc_id, sum(value) AS score FROM parsed
  WHERE term IN ('the', 'que', 'des', 'Straße', '2026') GROUP BY doc_id
)
SELECT doc_id, score,
       CAST(row_number() OVER (ORDER BY score DESC, doc_id COLLATE "C" ASC) AS INTEGER) AS position
FROM scores"""

SAVED_INDEX_BATCH_SEARCH_SQL = "WITH" + _SAVED + "," + _REQUESTS + """
SELECT r.request_id, p.doc_id, sum(p.value) AS score
FROM requests r JOIN parsed p USING (term) GROUP BY r.request_id, p.doc_id"""

_DOCUMENTS = r"""
dtoks AS (
  SELECT doc_id,
         list_filter(string_split_regex(
           regexp_replace(coalesce(text, ''), '[ \t\x0B\f]*([\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*)[ \t\x0B\f]*', chr(10) || '\1' || chr(10), 'g'),
           '[' || chr(13) || chr(10) || ']'), lambda x: x <> '') AS t
  FROM documents
),
dcounts AS (SELECT unnest(t) AS term, doc_id FROM dtoks),
counts AS (SELECT term, doc_id, count(*) AS cnt FROM dcounts GROUP BY term, doc_id),
dfs AS (SELECT term, count(*) AS df FROM counts GROUP BY term),
n AS (SELECT count(*) AS n FROM documents),
tfidf AS (
  SELECT c.term, c.doc_id, (1 + log10(c.cnt)) * log10(1 + (n.n // d.df)) AS tfidf
  FROM counts c JOIN dfs d USING (term) CROSS JOIN n
)"""

DOCUMENTS_WORD_COUNT_SQL = "WITH" + _DOCUMENTS + "\nSELECT term, doc_id, CAST(cnt AS BIGINT) AS cnt FROM counts"

DOCUMENTS_TFIDF_INDEX_SQL = "WITH" + _DOCUMENTS + "\nSELECT term, doc_id, tfidf FROM tfidf"

DOCUMENTS_SEARCH_SQL = "WITH" + _DOCUMENTS + """,
scores AS (SELECT doc_id, sum(tfidf) AS score FROM tfidf WHERE term IN ('this', 'que', 'des') GROUP BY doc_id)
SELECT doc_id, score, CAST(row_number() OVER (ORDER BY score DESC, doc_id ASC) AS INTEGER) AS position
FROM scores"""
