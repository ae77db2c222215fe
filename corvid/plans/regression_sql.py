"""DuckDB SQL stating the results of the regression jobs that need no solve."""

_PARSED = r"""
once AS (SELECT DISTINCT ON (dataset, line_no) dataset, line_no, line FROM observations),
fields AS (
  SELECT dataset, line_no, line, list_transform(string_split(line, ','), lambda f: trim(f)) AS f FROM once
),
parsed AS (
  SELECT dataset, line_no, line, len(f) AS width,
         list_bool_and(list_transform(f, lambda v: regexp_full_match(v, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))) AS valid,
         f
  FROM fields
),
good AS (
  SELECT dataset FROM parsed GROUP BY dataset HAVING bool_and(valid) AND min(width) = max(width)
),
obs AS (
  SELECT p.dataset, p.line_no, CAST(p.f[1] AS DOUBLE) AS y,
         [1.0] || list_transform(p.f[2:], lambda v: CAST(v AS DOUBLE)) AS z
  FROM parsed p JOIN good USING (dataset)
)"""

GRAM_MATRIX_SQL = "WITH" + _PARSED + """
SELECT dataset, CAST(i AS INTEGER) AS i, CAST(j AS INTEGER) AS j, sum(z[i + 1] * z[j + 1]) AS value
FROM obs, LATERAL (SELECT unnest(range(len(obs.z))) AS i) a, LATERAL (SELECT unnest(range(len(obs.z))) AS j) b
GROUP BY dataset, i, j"""

MOMENT_VECTOR_SQL = "WITH" + _PARSED + """
SELECT dataset, CAST(i AS INTEGER) AS i, sum(z[i + 1] * y) AS value
FROM obs, LATERAL (SELECT unnest(range(len(obs.z))) AS i) a
GROUP BY dataset, i"""

VALIDATE_OBSERVATIONS_SQL = "WITH" + _PARSED + """,
first AS (SELECT dataset, arg_min(width, line_no) AS first_width FROM parsed GROUP BY dataset)
SELECT dataset, line_no, line, reason FROM (
  SELECT p.dataset, p.line_no, p.line,
         CASE WHEN trim(p.line) = '' THEN 'blank'
              WHEN NOT p.valid THEN 'not_numeric'
              WHEN p.width <> f.first_width THEN 'wrong_width' END AS reason
  FROM parsed p JOIN first f USING (dataset))
WHERE reason IS NOT NULL"""

READ_OBSERVATIONS_SQL = "WITH" + _PARSED + """
SELECT line_no, y, z[2:] AS x FROM obs WHERE dataset = 'fleet-telemetry'"""

DESIGN_MATRIX_SQL = "WITH" + _PARSED + """
SELECT line_no, y, z FROM obs WHERE dataset = 'fleet-telemetry'"""
