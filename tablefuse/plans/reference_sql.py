"""Reference SQL for the jobs, written for DuckDB over the same input tables.

Each constant states in plain SQL what one job returns, independently of the
Spark plan, with the tables registered as views under their own names.  The
tests run both and compare the rows.  Shared pieces (the current-row rule,
the parsing rules, the winning correction) are fragments combined below.
"""

from __future__ import annotations


def _count(c: str) -> str:
    """Count rule: pad-trim, delete commas, digits only, else NULL."""
    s = f"replace(trim({c}, ' ' || chr(160)), ',', '')"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS BIGINT) END)"


def _int(c: str) -> str:
    """Year rule: pad-trim, digits only, else NULL."""
    s = f"trim({c}, ' ' || chr(160))"
    return f"(CASE WHEN regexp_full_match({s}, '[0-9]+') THEN TRY_CAST({s} AS INTEGER) END)"


def _state_key(c: str) -> str:
    return f"nullif(lower(trim({c}, ' ' || chr(160))), '')"


def _model_key(c: str) -> str:
    return (f"nullif(lower(regexp_replace(trim({c}, ' ' || chr(160)), '[\\s' || chr(160) || ']+', "
            f"' ', 'g')), '')")


CURRENT_ROWS_CTE = f"""
cur AS (
  SELECT DISTINCT r.*
  FROM theft_reports r
  JOIN (SELECT source_file, max(loaded_at) AS m FROM theft_reports GROUP BY source_file) l
    ON r.source_file = l.source_file AND r.loaded_at = l.m
  WHERE coalesce(r.state, r.rank, r.make_model, r.model_year, r.thefts) IS NOT NULL
),
parsed AS (
  SELECT source_file, line_no, agency, report_month, state, rank, make_model,
         {_int('model_year')} AS model_year, {_count('thefts')} AS thefts
  FROM cur
),
bl AS (
  SELECT DISTINCT car_brand, country_of_origin FROM brand_origins
  WHERE car_brand IS NOT NULL AND length(car_brand) > 0
),
win AS (
  SELECT agency, report_month, make_model, y, c, update_id, submitted_at FROM (
    SELECT agency, report_month, make_model, {_int('model_year')} AS y, {_count('thefts')} AS c,
           update_id, submitted_at FROM theft_updates) u
  WHERE c IS NOT NULL AND y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY agency, report_month, make_model, y
                             ORDER BY submitted_at DESC, update_id DESC) = 1
),
corrected AS (
  SELECT p.source_file, p.line_no, p.agency, p.report_month, p.state, p.rank, p.make_model,
         p.model_year, CASE WHEN w.y IS NOT NULL THEN w.c ELSE p.thefts END AS thefts,
         p.thefts AS original, w.y IS NOT NULL AS corrected
  FROM parsed p LEFT JOIN win w
    ON p.agency = w.agency AND p.report_month = w.report_month AND p.make_model = w.make_model
   AND p.model_year = w.y
),
ef AS (
  SELECT p.*, b.car_brand, b.country_of_origin FROM parsed p JOIN bl b ON contains(p.make_model, b.car_brand)
),
cf AS (
  SELECT c.*, b.car_brand, b.country_of_origin FROM corrected c JOIN bl b ON contains(c.make_model, b.car_brand)
)
"""


def _with(body: str) -> str:
    return "WITH " + CURRENT_ROWS_CTE + body


CURRENT_DELIVERIES_SQL = _with("""
SELECT source_file, line_no, agency, report_month, loaded_at, state, rank, make_model, model_year, thefts
FROM cur""")

CLEAN_COUNTS_SQL = f"""
SELECT source_file, line_no, loaded_at, thefts, {_count('thefts')} AS thefts_clean,
       model_year, {_int('model_year')} AS year_clean
FROM theft_reports
WHERE coalesce(state, rank, make_model, model_year, thefts) IS NOT NULL"""

REFERENCE_PROJECTION_SQL = """
SELECT make_model AS "Car_Model", model_year AS "Year", thefts AS "Thefts", state AS "State"
FROM theft_reports"""

CONTAINS_JOIN_SQL = """
SELECT r.source_file, r.line_no, r.loaded_at, r.make_model, b.car_brand, b.country_of_origin
FROM theft_reports r JOIN brand_origins b ON contains(r.make_model, b.car_brand)"""

ENRICHED_FACTS_SQL = _with("""
SELECT source_file, line_no, agency, report_month, state, make_model, model_year, thefts,
       car_brand, country_of_origin FROM ef""")

CORRECTED_FACTS_SQL = _with("""
SELECT source_file, line_no, agency, report_month, state, make_model, model_year, thefts,
       car_brand, country_of_origin FROM cf""")

UNMATCHED_FACTS_SQL = _with("""
SELECT source_file, line_no, agency, report_month, state, make_model, model_year, thefts FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM bl WHERE contains(c.make_model, bl.car_brand))""")

LATEST_CORRECTION_PER_KEY_SQL = _with("""
SELECT agency, report_month, make_model, y AS model_year, update_id, c AS thefts, submitted_at FROM win""")

APPLY_UPDATES_SQL = _with("""
SELECT source_file, line_no, agency, report_month, make_model, model_year, thefts, corrected
FROM corrected""")

CORRECTIONS_LEFT_JOIN_SQL = _with(f"""
SELECT c.source_file, c.line_no, c.thefts, u.update_id, u.thefts AS update_thefts, u.submitted_at
FROM cur c LEFT JOIN theft_updates u
  ON c.agency = u.agency AND c.report_month = u.report_month AND c.make_model = u.make_model
 AND {_int('c.model_year')} = {_int('u.model_year')}""")

CORRECTED_FACTS_COMPAT_SQL = """
WITH base AS (
  SELECT r.state, r.make_model, r.model_year, r.thefts, b.car_brand, b.country_of_origin
  FROM theft_reports r JOIN brand_origins b ON contains(r.make_model, b.car_brand)
)
SELECT base.state AS "State", base.make_model AS "Car_Model", base.model_year AS "Year",
       coalesce(u.thefts, base.thefts) AS "Thefts", base.car_brand AS "Car_Brand",
       base.country_of_origin AS "Origin"
FROM base LEFT JOIN theft_updates u
  ON base.state = u.state AND base.model_year = u.model_year AND base.make_model = u.make_model"""

GROUP_SUM_BY_ORIGIN_SQL = _with("""
SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts,
       count(*) AS matched_rows
FROM cf GROUP BY country_of_origin""")

ORIGIN_REPORT_SQL = _with("""
SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts
FROM cf GROUP BY country_of_origin
ORDER BY total_thefts DESC NULLS LAST, origin ASC NULLS LAST LIMIT 5""")

TOP_K_GROUPS_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY total_thefts DESC NULLS LAST, origin ASC NULLS LAST) AS INTEGER)
         AS position, origin, total_thefts
FROM (SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts
      FROM ef GROUP BY country_of_origin)
ORDER BY position LIMIT 5""")

SORT_ORIGINS_DESC_SQL = _with("""
SELECT CAST(row_number() OVER (ORDER BY total_thefts DESC NULLS LAST, origin ASC NULLS LAST) AS INTEGER)
         AS position, origin, total_thefts
FROM (SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts
      FROM cf GROUP BY country_of_origin)""")

SHARE_BY_ORIGIN_SQL = _with("""
SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts,
       100.0 * sum(thefts) / nullif(sum(sum(thefts)) OVER (), 0) AS share_pct
FROM cf GROUP BY country_of_origin""")

SHARE_BY_BRAND_SQL = _with("""
SELECT car_brand, CAST(sum(thefts) AS BIGINT) AS total_thefts,
       100.0 * sum(thefts) / nullif(sum(sum(thefts)) OVER (), 0) AS share_pct
FROM cf GROUP BY car_brand""")

THEFTS_BY_STATE_AND_ORIGIN_SQL = _with(f"""
SELECT state_key, origin, total_thefts, rows,
       100.0 * total_thefts / nullif(sum(total_thefts) OVER (PARTITION BY state_key), 0) AS state_share_pct
FROM (SELECT {_state_key('state')} AS state_key, country_of_origin AS origin,
             CAST(sum(thefts) AS BIGINT) AS total_thefts, count(*) AS rows
      FROM cf GROUP BY 1, 2)""")

TOP_ORIGINS_PER_STATE_SQL = _with(f"""
SELECT state_key, CAST(position AS INTEGER) AS position, origin, total_thefts FROM (
  SELECT *, row_number() OVER (PARTITION BY state_key
                               ORDER BY total_thefts DESC, origin ASC NULLS LAST) AS position
  FROM (SELECT {_state_key('state')} AS state_key, country_of_origin AS origin,
               CAST(sum(thefts) AS BIGINT) AS total_thefts
        FROM cf GROUP BY 1, 2)
  WHERE state_key IS NOT NULL AND total_thefts IS NOT NULL)
WHERE position <= 3""")

MONTHLY_ORIGIN_TOTALS_SQL = _with("""
SELECT report_month, country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts,
       count(DISTINCT agency) AS agencies
FROM cf GROUP BY 1, 2""")

ORIGIN_SHARE_BY_MONTH_SQL = _with("""
SELECT report_month, origin, total_thefts,
       CASE WHEN total_thefts IS NOT NULL
            THEN 100.0 * total_thefts / nullif(sum(total_thefts) OVER (PARTITION BY report_month), 0)
       END AS share_pct
FROM (SELECT report_month, country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts
      FROM cf GROUP BY 1, 2)""")

VEHICLE_AGE_PROFILE_SQL = _with("""
SELECT country_of_origin AS origin, CAST(year(report_month) - model_year AS INTEGER) AS age,
       CAST(sum(thefts) AS BIGINT) AS total_thefts, count(*) AS rows
FROM cf WHERE model_year IS NOT NULL GROUP BY 1, 2""")

ORIGIN_RANK_BY_YEAR_SQL = _with("""
, yr AS (
  SELECT CAST(year(report_month) AS INTEGER) AS report_year, country_of_origin AS origin,
         CAST(sum(thefts) AS BIGINT) AS total_thefts
  FROM cf GROUP BY 1, 2
), rk AS (
  SELECT *, CAST(rank() OVER (PARTITION BY report_year ORDER BY total_thefts DESC NULLS LAST) AS INTEGER)
              AS year_rank FROM yr
)
SELECT a.report_year, a.origin, a.total_thefts, a.year_rank, b.year_rank AS prev_rank,
       b.year_rank - a.year_rank AS rank_change
FROM rk a LEFT JOIN rk b ON b.report_year = a.report_year - 1 AND b.origin IS NOT DISTINCT FROM a.origin""")

CORRECTION_IMPACT_BY_ORIGIN_SQL = _with("""
SELECT country_of_origin AS origin, CAST(sum(original) AS BIGINT) AS before_total,
       CAST(sum(thefts) AS BIGINT) AS after_total,
       CAST(coalesce(sum(thefts), 0) - coalesce(sum(original), 0) AS BIGINT) AS delta,
       count(*) FILTER (WHERE thefts IS DISTINCT FROM original) AS changed_rows
FROM cf GROUP BY 1""")

MULTI_BRAND_MATCHES_SQL = _with("""
SELECT source_file, line_no, any_value(make_model) AS make_model,
       list_sort(list_distinct(list(car_brand))) AS brands, count(*) AS pairs
FROM ef GROUP BY source_file, line_no HAVING count(*) >= 2""")

UNMATCHED_BRAND_CANDIDATES_SQL = _with(f"""
SELECT CASE WHEN trim(make_model, ' ' || chr(160)) <> ''
            THEN split_part(trim(make_model, ' ' || chr(160)), ' ', 1) END AS candidate,
       count(*) AS rows, CAST(sum({_count('thefts')}) AS BIGINT) AS total_thefts,
       count(DISTINCT make_model) AS models
FROM cur c
WHERE NOT EXISTS (SELECT 1 FROM bl WHERE contains(c.make_model, bl.car_brand))
GROUP BY 1""")

LATE_DELIVERY_REPORT_SQL = """
SELECT source_file, loaded_at, agency, report_month, lag_days, lines FROM (
  SELECT source_file, loaded_at, min(agency) AS agency, min(report_month) AS report_month,
         CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(min(report_month) + INTERVAL 1 MONTH AS TIMESTAMP)))
                    / 86400000000.0) AS INTEGER) AS lag_days,
         count(DISTINCT line_no) AS lines
  FROM theft_reports GROUP BY source_file, loaded_at)
WHERE lag_days > 60"""

TOP_MODELS_PER_STATE_SQL = _with(f"""
SELECT state_key, model_key, total_thefts, CAST(model_rank AS INTEGER) AS model_rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY state_key ORDER BY total_thefts DESC) AS model_rank
  FROM (SELECT {_state_key('state')} AS state_key, {_model_key('make_model')} AS model_key,
               CAST(sum(thefts) AS BIGINT) AS total_thefts
        FROM corrected GROUP BY 1, 2)
  WHERE state_key IS NOT NULL AND model_key IS NOT NULL AND total_thefts IS NOT NULL)
WHERE model_rank <= 10""")

MODEL_YEAR_OVER_YEAR_SQL = _with(f"""
, t AS (
  SELECT {_model_key('make_model')} AS model_key, CAST(year(report_month) AS INTEGER) AS report_year,
         CAST(sum(thefts) AS BIGINT) AS total_thefts
  FROM corrected WHERE thefts IS NOT NULL GROUP BY 1, 2
)
SELECT a.model_key, a.report_year, a.total_thefts, b.total_thefts AS prev_total,
       100.0 * (a.total_thefts - b.total_thefts) / nullif(b.total_thefts, 0) AS change_pct
FROM t a LEFT JOIN t b ON a.model_key = b.model_key AND b.report_year = a.report_year - 1
WHERE a.model_key IS NOT NULL""")

RANK_WITHIN_GROUP_SQL = _with(f"""
, ranked AS (
  SELECT source_file, thefts, dense_rank() OVER (PARTITION BY source_file ORDER BY thefts DESC) AS r
  FROM (SELECT DISTINCT source_file, thefts FROM corrected WHERE thefts IS NOT NULL)
)
SELECT c.source_file, c.line_no, c.thefts, {_int('c.rank')} AS old_rank,
       CAST(r.r AS INTEGER) AS new_rank,
       CASE WHEN {_int('c.rank')} IS NOT NULL AND r.r IS NOT NULL THEN {_int('c.rank')} <> r.r END
         AS rank_changed
FROM corrected c LEFT JOIN ranked r ON c.source_file = r.source_file AND c.thefts = r.thefts""")

RANK_CONSISTENCY_CHECK_SQL = _with(f"""
, ranked AS (
  SELECT source_file, thefts, dense_rank() OVER (PARTITION BY source_file ORDER BY thefts DESC) AS r
  FROM (SELECT DISTINCT source_file, thefts FROM parsed WHERE thefts IS NOT NULL)
)
SELECT p.source_file, p.line_no, p.thefts AS count, {_int('p.rank')} AS given_rank,
       CAST(r.r AS INTEGER) AS expected_rank
FROM parsed p JOIN ranked r ON p.source_file = r.source_file AND p.thefts = r.thefts
WHERE {_int('p.rank')} IS NULL OR {_int('p.rank')} <> r.r""")

STATE_SPELLING_VARIANTS_SQL = """
SELECT state, lower(trim(state, ' ' || chr(160))) AS state_key, count(*) AS rows,
       count(*) OVER (PARTITION BY lower(trim(state, ' ' || chr(160)))) AS variants
FROM theft_reports WHERE state IS NOT NULL GROUP BY state"""

REPORT_FILE_SUMMARY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM theft_reports)
SELECT source_file, loaded_at, min(agency) AS agency, min(report_month) AS report_month,
       count(DISTINCT line_no) AS lines,
       count(*) FILTER (WHERE coalesce(state, rank, make_model, model_year, thefts) IS NULL) AS empty_lines,
       count(*) FILTER (WHERE coalesce(state, rank, make_model, model_year, thefts) IS NOT NULL
                          AND {_count('thefts')} IS NULL) AS bad_counts,
       CAST(sum({_count('thefts')}) AS BIGINT) AS total_thefts,
       loaded_at = max(max(loaded_at)) OVER (PARTITION BY source_file) AS is_current
FROM d GROUP BY source_file, loaded_at"""

ENRICHED_ROW_COUNT_SQL = _with("""
SELECT (SELECT count(*) FROM theft_reports) AS report_rows,
       (SELECT count(*) FROM cur) AS current_rows,
       (SELECT count(*) FROM ef) AS enriched_rows,
       (SELECT count(*) FROM cur c
        WHERE NOT EXISTS (SELECT 1 FROM bl WHERE contains(c.make_model, bl.car_brand))) AS unmatched_rows""")

CONTAINS_JOIN_LARGE_LOOKUP_SQL = _with("""
SELECT c.source_file, c.line_no, c.make_model, p.pattern_id, p.pattern, p.car_brand, p.country_of_origin
FROM cur c JOIN model_patterns p
  ON p.pattern IS NOT NULL AND length(p.pattern) > 0 AND contains(c.make_model, p.pattern)""")

AGENCY_REPORTING_COVERAGE_SQL = _with("""
, home AS (
  SELECT agency, sk AS state_key FROM (
    SELECT agency, lower(trim(state, ' ' || chr(160))) AS sk, count(*) AS n FROM cur
    WHERE state IS NOT NULL GROUP BY 1, 2)
  QUALIFY row_number() OVER (PARTITION BY agency ORDER BY n DESC, sk ASC) = 1
)
SELECT h.state_key, c.report_month, count(DISTINCT c.agency) AS agencies,
       count(DISTINCT c.source_file) AS files, count(*) AS lines
FROM cur c LEFT JOIN home h ON c.agency = h.agency GROUP BY 1, 2""")

APPROX_TOP_MODELS_SQL = _with(f"""
SELECT model_key, CAST(sum(count) AS DOUBLE) AS approx_total
FROM (SELECT {_model_key('make_model')} AS model_key, {_count('thefts')} AS count FROM cur)
WHERE model_key IS NOT NULL
GROUP BY model_key
ORDER BY approx_total DESC NULLS LAST, model_key LIMIT 20""")

UPDATE_AUDIT_SQL = _with(f"""
, targets AS (
  SELECT agency, report_month, make_model, model_year, min(thefts) AS mn, max(thefts) AS mx,
         count(*) FILTER (WHERE thefts IS NULL) AS nulls
  FROM parsed p WHERE EXISTS (SELECT 1 FROM bl WHERE contains(p.make_model, bl.car_brand))
  GROUP BY 1, 2, 3, 4
), u AS (
  SELECT DISTINCT update_id, agency, report_month, make_model, {_int('model_year')} AS y,
         {_count('thefts')} AS c FROM theft_updates
)
SELECT u.update_id,
       CASE WHEN t.agency IS NULL THEN 'no_target'
            WHEN u.c IS NULL THEN 'null_value'
            WHEN w.update_id <> u.update_id THEN 'superseded'
            WHEN t.nulls > 0 OR t.mn <> u.c OR t.mx <> u.c THEN 'changed'
            ELSE 'unchanged' END AS status
FROM u
LEFT JOIN targets t ON u.agency = t.agency AND u.report_month = t.report_month
  AND u.make_model = t.make_model AND u.y = t.model_year
LEFT JOIN win w ON u.agency = w.agency AND u.report_month = w.report_month
  AND u.make_model = w.make_model AND u.y = w.y""")

ORIGIN_REPORT_COMPAT_SQL = """
SELECT b.country_of_origin AS "Origin",
       sum(CASE WHEN regexp_full_match(trim(r.thefts, chr(32) || chr(9) || chr(10) || chr(13)),
                                       '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                THEN TRY_CAST(trim(r.thefts, chr(32) || chr(9) || chr(10) || chr(13)) AS DOUBLE) END)
         AS "sum(Thefts)"
FROM theft_reports r JOIN brand_origins b ON contains(r.make_model, b.car_brand)
GROUP BY 1"""

VALIDATE_REPORT_ROWS_SQL = _with("""
SELECT * FROM (
  SELECT source_file, line_no, 'missing_state' AS problem, state AS raw_value FROM cur
   WHERE coalesce(trim(state, ' ' || chr(160)) = '', true)
  UNION ALL
  SELECT source_file, line_no, 'missing_model', make_model FROM cur
   WHERE coalesce(trim(make_model, ' ' || chr(160)) = '', true)
  UNION ALL
  SELECT source_file, line_no, 'bad_year', model_year FROM cur
   WHERE NOT coalesce(regexp_full_match(trim(model_year, ' ' || chr(160)), '[0-9]+'), false)
  UNION ALL
  SELECT source_file, line_no, 'bad_count', thefts FROM cur
   WHERE NOT coalesce(regexp_full_match(replace(trim(thefts, ' ' || chr(160)), ',', ''), '[0-9]+'), false)
  UNION ALL
  SELECT source_file, line_no, 'bad_rank', rank FROM cur
   WHERE NOT coalesce(regexp_full_match(trim(rank, ' ' || chr(160)), '[0-9]+')
                      AND TRY_CAST(trim(rank, ' ' || chr(160)) AS HUGEINT) > 0, false)
)""")

_WS_CLASS = "'[\\s' || chr(160) || ']'"


def _ws_trim(c: str) -> str:
    return (f"regexp_replace({c}, '^' || {_WS_CLASS} || '+|' || {_WS_CLASS} || '+$', '', 'g')")


BRAND_LOOKUP_CHECK_SQL = f"""
WITH b AS (SELECT car_brand, country_of_origin FROM brand_origins),
copies AS (SELECT car_brand, country_of_origin, count(*) AS n FROM b GROUP BY ALL),
ctry AS (SELECT car_brand, count(DISTINCT country_of_origin) AS k FROM b GROUP BY car_brand),
f AS (
  SELECT b.car_brand, b.country_of_origin, c.n, t.k, {_ws_trim('b.car_brand')} AS tr
  FROM b
  JOIN copies c ON b.car_brand IS NOT DISTINCT FROM c.car_brand
               AND b.country_of_origin IS NOT DISTINCT FROM c.country_of_origin
  JOIN ctry t ON b.car_brand IS NOT DISTINCT FROM t.car_brand
)
SELECT car_brand, country_of_origin, 'null_brand' AS problem, NULL AS other FROM f WHERE car_brand IS NULL
UNION ALL SELECT car_brand, country_of_origin, 'blank_brand', NULL FROM f WHERE tr = ''
UNION ALL SELECT car_brand, country_of_origin, 'padded', NULL FROM f WHERE tr <> car_brand
UNION ALL SELECT car_brand, country_of_origin, 'null_origin', NULL FROM f WHERE country_of_origin IS NULL
UNION ALL SELECT car_brand, country_of_origin, 'repeated', NULL FROM f WHERE n > 1
UNION ALL SELECT car_brand, country_of_origin, 'conflict', NULL FROM f
  WHERE car_brand IS NOT NULL AND ((country_of_origin IS NULL AND k >= 1)
                                   OR (country_of_origin IS NOT NULL AND k >= 2))
UNION ALL SELECT b.car_brand, b.country_of_origin, 'contains_other', o.other
  FROM b JOIN (SELECT DISTINCT car_brand AS other FROM brand_origins
               WHERE car_brand IS NOT NULL AND length(car_brand) > 0) o
    ON contains(b.car_brand, o.other) AND o.other <> b.car_brand"""

PATTERN_LOOKUP_CHECK_SQL = f"""
WITH p AS (SELECT pattern_id, pattern, car_brand, country_of_origin FROM model_patterns),
ids AS (SELECT pattern, car_brand, count(DISTINCT pattern_id) AS n FROM p GROUP BY ALL),
brs AS (SELECT pattern, count(DISTINCT car_brand) AS k FROM p GROUP BY pattern),
f AS (
  SELECT p.*, ids.n, brs.k, {_ws_trim('p.pattern')} AS tr
  FROM p
  JOIN ids ON p.pattern IS NOT DISTINCT FROM ids.pattern AND p.car_brand IS NOT DISTINCT FROM ids.car_brand
  JOIN brs ON p.pattern IS NOT DISTINCT FROM brs.pattern
)
SELECT pattern_id, pattern, 'null_pattern' AS problem FROM f WHERE pattern IS NULL
UNION ALL SELECT pattern_id, pattern, 'blank_pattern' FROM f WHERE tr = ''
UNION ALL SELECT pattern_id, pattern, 'padded' FROM f WHERE tr <> pattern
UNION ALL SELECT pattern_id, pattern, 'short_pattern' FROM f WHERE tr <> '' AND length(pattern) < 4
UNION ALL SELECT pattern_id, pattern, 'repeated' FROM f WHERE pattern IS NOT NULL AND n > 1
UNION ALL SELECT pattern_id, pattern, 'conflict' FROM f WHERE pattern IS NOT NULL AND k > 1
UNION ALL SELECT pattern_id, pattern, 'null_origin' FROM f WHERE country_of_origin IS NULL"""

# Hexadecimal numbers are left out: SQL has no cast for them.
LENIENT_NUMERIC_CAST_SQL = """
SELECT source_file, line_no, loaded_at, thefts,
       CASE WHEN regexp_full_match(t, '[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
            THEN TRY_CAST(regexp_replace(t, '([0-9.])[dDfF]$', '\\1') AS DOUBLE)
       END AS thefts_double
FROM (SELECT *, regexp_replace(thefts, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM theft_reports)"""

PREVIEW_ROWS_SQL = _with("""
SELECT source_file, line_no, make_model, model_year, thefts, state, car_brand, country_of_origin
FROM ef ORDER BY source_file, line_no, car_brand NULLS LAST, country_of_origin NULLS LAST LIMIT 50""")

REPARTITION_BY_MODEL_YEAR_SQL = _with("""
SELECT source_file, line_no, make_model, model_year, thefts, state, car_brand, country_of_origin FROM ef""")

CORRECTION_BACKLOG_SQL = UPDATE_AUDIT_SQL.replace("\nSELECT u.update_id,", "\n, audit AS (SELECT u.update_id,", 1) + """)
, info AS (SELECT DISTINCT update_id, agency, submitted_at FROM theft_updates)
SELECT i.agency, a.status, count(*) AS corrections, min(i.submitted_at) AS first_submitted,
       max(i.submitted_at) AS last_submitted
FROM audit a JOIN info i ON a.update_id = i.update_id
WHERE a.status IN ('no_target', 'null_value')
GROUP BY 1, 2"""

COMPAT_VS_DEFAULT_REPORT_SQL = _with(f"""
, compat AS (
  SELECT b.country_of_origin AS origin,
         sum(CASE WHEN regexp_full_match(regexp_replace(r.thefts, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                         '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                  THEN TRY_CAST(regexp_replace(r.thefts, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE)
             END) AS compat_total
  FROM theft_reports r JOIN brand_origins b ON contains(r.make_model, b.car_brand) GROUP BY 1
), dflt AS (
  SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS default_total FROM cf GROUP BY 1
), c AS (
  SELECT *, CAST(row_number() OVER (ORDER BY compat_total DESC NULLS LAST, origin ASC NULLS LAST) AS INTEGER)
              AS compat_position FROM compat
), d AS (
  SELECT *, CAST(row_number() OVER (ORDER BY default_total DESC NULLS LAST, origin ASC NULLS LAST) AS INTEGER)
              AS default_position FROM dflt
)
SELECT CASE WHEN c.compat_position IS NOT NULL THEN c.origin ELSE d.origin END AS origin,
       c.compat_total, d.default_total, c.compat_position, d.default_position
FROM c FULL OUTER JOIN d ON c.origin IS NOT DISTINCT FROM d.origin""")

REDELIVERY_CHANGES_SQL = """
WITH deliv AS (
  SELECT source_file, loaded_at, row_number() OVER (PARTITION BY source_file ORDER BY loaded_at DESC) AS r
  FROM (SELECT DISTINCT source_file, loaded_at FROM theft_reports)
), pairs AS (
  SELECT source_file, max(loaded_at) FILTER (WHERE r = 2) AS old_loaded_at,
         max(loaded_at) FILTER (WHERE r = 1) AS new_loaded_at
  FROM deliv WHERE r <= 2 GROUP BY source_file HAVING count(*) = 2
), rows AS (SELECT DISTINCT source_file, loaded_at, line_no, state, rank, make_model, model_year, thefts
            FROM theft_reports),
o AS (SELECT r.* FROM rows r JOIN pairs p ON r.source_file = p.source_file AND r.loaded_at = p.old_loaded_at),
n AS (SELECT r.* FROM rows r JOIN pairs p ON r.source_file = p.source_file AND r.loaded_at = p.new_loaded_at)
SELECT coalesce(o.source_file, n.source_file) AS source_file, coalesce(o.line_no, n.line_no) AS line_no,
       o.loaded_at AS old_loaded_at, n.loaded_at AS new_loaded_at, o.thefts AS old_thefts,
       n.thefts AS new_thefts
FROM o FULL OUTER JOIN n ON o.source_file = n.source_file AND o.line_no = n.line_no
WHERE o.line_no IS NULL OR n.line_no IS NULL
   OR o.state IS DISTINCT FROM n.state OR o.rank IS DISTINCT FROM n.rank
   OR o.make_model IS DISTINCT FROM n.make_model OR o.model_year IS DISTINCT FROM n.model_year
   OR o.thefts IS DISTINCT FROM n.thefts"""

BRAND_PATTERN_DISAGREEMENT_SQL = _with("""
, b AS (
  SELECT c.source_file, c.line_no, list_sort(list_distinct(list(bl.car_brand))) AS lookup_brands
  FROM cur c JOIN bl ON contains(c.make_model, bl.car_brand) GROUP BY 1, 2
), p AS (
  SELECT c.source_file, c.line_no, any_value(c.make_model) AS make_model,
         list_sort(list_distinct(list(m.car_brand))) AS pattern_brands
  FROM cur c JOIN model_patterns m
    ON m.pattern IS NOT NULL AND length(m.pattern) > 0 AND contains(c.make_model, m.pattern)
  GROUP BY 1, 2
)
SELECT p.source_file, p.line_no, p.make_model, coalesce(b.lookup_brands, []::VARCHAR[]) AS lookup_brands,
       p.pattern_brands,
       CASE WHEN b.lookup_brands IS NULL THEN 'brand_only_missing' ELSE 'differ' END AS kind
FROM p LEFT JOIN b ON p.source_file = b.source_file AND p.line_no = b.line_no
WHERE b.lookup_brands IS NULL OR b.lookup_brands <> p.pattern_brands""")

_LINE_FIELD = '("(?:[^"]|"")*"|[^,"]*)'
_LINE_PATTERN = "^" + ",".join([_LINE_FIELD] * 5) + "$"


def _unquoted(i: int) -> str:
    f = f"regexp_extract(t, '{_LINE_PATTERN}', {i})"
    return (f"nullif(CASE WHEN starts_with({f}, '\"') "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END, '')")


INGEST_REPORT_LINES_SQL = f"""
WITH l AS (
  SELECT source_file, line_no, received_at, regexp_replace(line, chr(13) || '$', '') AS t
  FROM report_lines WHERE line_no > 1
), ok AS (
  SELECT source_file, line_no, received_at, {_unquoted(1)} AS state, {_unquoted(2)} AS rank,
         {_unquoted(3)} AS make_model, {_unquoted(4)} AS model_year, {_unquoted(5)} AS thefts
  FROM l WHERE NOT regexp_full_match(t, ',*') AND regexp_full_match(t, '{_LINE_PATTERN[1:-1]}')
)
SELECT * FROM ok WHERE coalesce(state, rank, make_model, model_year, thefts) IS NOT NULL"""

INCREMENTAL_REPORT_LOAD_SQL = INGEST_REPORT_LINES_SQL
STREAM_REPORT_INGEST_SQL = INGEST_REPORT_LINES_SQL
REPORT_CSV_EXPORT_SQL = ORIGIN_REPORT_SQL
PARTITIONED_FACT_WRITE_SQL = CORRECTED_FACTS_SQL
THEFT_REPORT_ETL_SQL = CORRECTED_FACTS_SQL

DOCUMENT_TABLE_LOAD_SQL = "SELECT * FROM document_records"
DOCUMENT_PARTITION_READ_SQL = "SELECT * FROM document_records WHERE load_batch = 1"

STREAM_DEDUP_ROWS_SQL = """
SELECT DISTINCT source_file, line_no, agency, report_month, loaded_at, state, rank, make_model,
       model_year, thefts FROM theft_reports"""

STREAM_LATE_FILE_ALERTS_SQL = """
SELECT source_file, loaded_at, agency, report_month, lag_days FROM (
  SELECT source_file, loaded_at, min(agency) AS agency, min(report_month) AS report_month,
         CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(min(report_month) + INTERVAL 1 MONTH AS TIMESTAMP)))
                    / 86400000000.0) AS INTEGER) AS lag_days
  FROM theft_reports GROUP BY source_file, loaded_at)
WHERE lag_days > 60"""

STREAM_CORRECTIONS_UPSERT_SQL = LATEST_CORRECTION_PER_KEY_SQL

STREAM_ORIGIN_TOTALS_SQL = _with("""
SELECT country_of_origin AS origin, CAST(sum(thefts) AS BIGINT) AS total_thefts FROM ef GROUP BY 1""")

CORRECTION_APPLY_HISTORY_SQL = _with(f"""
, u AS (
  SELECT DISTINCT update_id, agency, report_month, make_model, {_int('model_year')} AS y, {_count('thefts')} AS c, submitted_at
  FROM theft_updates
),
h AS (
  SELECT p.source_file, p.line_no, u.update_id, u.submitted_at, p.thefts, u.c,
         row_number() OVER (PARTITION BY p.source_file, p.line_no ORDER BY u.submitted_at, u.update_id) AS position
  FROM parsed p JOIN u ON p.agency = u.agency AND p.report_month = u.report_month AND p.make_model = u.make_model AND p.model_year = u.y
)
SELECT source_file, line_no, position, update_id, submitted_at, thefts AS reported_thefts, c AS corrected_thefts,
       coalesce(position = max(position) FILTER (c IS NOT NULL) OVER (PARTITION BY source_file, line_no), false) AS in_force
FROM h""")

REPORT_MONTH_COMPLETENESS_SQL = f"""
WITH cuts AS (
  SELECT report_month, k, CASE WHEN k > 0 THEN CAST(report_month + to_months(CAST(k + 1 AS INTEGER)) AS TIMESTAMP) ELSE TIMESTAMP '9999-01-01' END AS cut
  FROM (SELECT DISTINCT report_month FROM theft_reports), range(0, 13) r(k)
),
deliveries AS (SELECT DISTINCT source_file, CAST(loaded_at AS TIMESTAMP) AS loaded FROM theft_reports),
latest AS (
  SELECT report_month, k, cut, source_file, max(loaded) AS loaded FROM cuts JOIN deliveries ON loaded < cut GROUP BY ALL
),
lines AS (
  SELECT DISTINCT source_file, line_no, CAST(loaded_at AS TIMESTAMP) AS loaded, agency, report_month, make_model,
         {_int('model_year')} AS y, {_count('thefts')} AS c
  FROM theft_reports WHERE coalesce(state, rank, make_model, model_year, thefts) IS NOT NULL
),
known AS (
  SELECT * FROM cuts JOIN (
    SELECT agency, report_month, make_model, {_int('model_year')} AS y, {_count('thefts')} AS c, update_id,
           CAST(submitted_at AS TIMESTAMP) AS submitted FROM theft_updates) u USING (report_month)
  WHERE submitted < cut AND c IS NOT NULL AND y IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY report_month, k, agency, make_model, y ORDER BY submitted DESC, update_id DESC) = 1
),
totals AS (
  SELECT t.report_month, t.k, count(DISTINCT l.source_file) AS files, CAST(sum(coalesce(w.c, l.c)) AS BIGINT) AS total
  FROM latest t JOIN lines l ON l.source_file = t.source_file AND l.loaded = t.loaded AND l.report_month = t.report_month
  LEFT JOIN known w ON w.report_month = t.report_month AND w.k = t.k AND w.agency = l.agency AND w.make_model = l.make_model AND w.y = l.y
  GROUP BY ALL
)
SELECT c.report_month, CAST(c.k AS INTEGER) AS months_after, t.total AS known_total, coalesce(t.files, 0) AS files, f.total AS final_total,
       100.0 * t.total / nullif(f.total, 0) AS known_pct
FROM cuts c LEFT JOIN totals t ON t.report_month = c.report_month AND t.k = c.k
LEFT JOIN totals f ON f.report_month = c.report_month AND f.k = 0
WHERE c.k > 0"""

MISSING_REPORT_PERIODS_SQL = """
WITH sent AS (
  SELECT agency, CAST(date_trunc('month', report_month) AS DATE) AS m FROM theft_reports
  UNION
  SELECT regexp_extract(f, '^(.+)_[0-9]{6}\\.csv$', 1),
         TRY_CAST(regexp_replace(f, '^.+_([0-9]{4})([0-9]{2})\\.csv$', '\\1-\\2-01') AS DATE)
  FROM (SELECT DISTINCT regexp_extract(source_file, '[^/]*$') AS f FROM report_lines)
  WHERE regexp_full_match(f, '.+_[0-9]{4}(0[1-9]|1[0-2])\\.csv')
),
expected AS (
  SELECT agency, CAST(unnest(generate_series(first, last, INTERVAL 1 MONTH)) AS DATE) AS m, last
  FROM (SELECT agency, min(m) AS first, (SELECT max(m) FROM sent) AS last FROM sent GROUP BY agency)
),
missing AS (
  SELECT e.*, date_diff('month', DATE '2000-01-01', e.m) - row_number() OVER (PARTITION BY e.agency ORDER BY e.m) AS run
  FROM expected e ANTI JOIN sent s ON s.agency = e.agency AND s.m = e.m
)
SELECT agency, min(m) AS gap_start, max(m) AS gap_end, CAST(count(*) AS INTEGER) AS months, max(m) = last AS is_open
FROM missing GROUP BY agency, run, last"""

SINGLE_BRAND_ATTRIBUTION_SQL = _with("""
, texts AS (SELECT DISTINCT make_model AS t FROM corrected WHERE make_model IS NOT NULL),
names AS (
  SELECT trim(car_brand, ' ' || chr(160)) AS n, min(country_of_origin) AS o FROM brand_origins
  GROUP BY ALL HAVING length(n) > 0
),
by_name AS (
  SELECT t, n AS car_brand, o AS country_of_origin, 'brand' AS matched_by FROM texts JOIN names ON contains(t, n)
  QUALIFY row_number() OVER (PARTITION BY t ORDER BY instr(t, n), length(n) DESC) = 1
),
patterns AS (SELECT *, trim(pattern, ' ' || chr(160)) AS p FROM model_patterns WHERE length(p) > 0),
by_pattern AS (
  SELECT t, car_brand, country_of_origin, 'pattern' AS matched_by
  FROM (SELECT t FROM texts ANTI JOIN by_name USING (t)) JOIN patterns ON contains(t, p)
  QUALIFY row_number() OVER (PARTITION BY t ORDER BY length(p) DESC, pattern_id) = 1
)
SELECT c.source_file, c.line_no, c.make_model, c.thefts, m.car_brand, m.country_of_origin, m.matched_by
FROM corrected c LEFT JOIN (FROM by_name UNION ALL FROM by_pattern) m ON c.make_model = m.t""")


def _plain(c: str) -> str:
    """Outer spaces and no-break spaces removed, inner runs of them one space, lower case; NULL if empty."""
    return (f"nullif(lower(regexp_replace(trim({c}, ' ' || chr(160)), '[ ' || chr(160) || ']+', ' ', 'g')), '')")


CORRECTION_TARGET_SUGGESTIONS_SQL = _with(f"""
, given AS (
  SELECT DISTINCT update_id, agency, report_month, make_model, {_int('model_year')} AS y, trim(rank, ' ') AS r, {_plain('make_model')} AS form
  FROM theft_updates WHERE {_count('thefts')} IS NOT NULL
),
missed AS (
  SELECT * FROM given g WHERE NOT EXISTS (
    SELECT 1 FROM parsed p WHERE p.agency = g.agency AND p.report_month = g.report_month AND p.make_model = g.make_model AND p.model_year = g.y)
)
SELECT m.update_id, CASE WHEN p.model_year = m.y THEN 'spelling' ELSE 'model_year' END AS mismatch,
       p.source_file, p.line_no, p.make_model, p.model_year
FROM missed m JOIN parsed p ON p.agency = m.agency AND p.report_month = m.report_month AND {_plain('p.make_model')} = m.form
QUALIFY row_number() OVER (PARTITION BY m.update_id ORDER BY coalesce(p.model_year = m.y, false) DESC,
                           coalesce(trim(p.rank, ' ') = m.r, false) DESC, p.source_file, p.line_no) = 1""")

BRAND_ATTRIBUTION_AT_DELIVERY_SQL = _with("""
, patterns AS (SELECT *, trim(pattern, ' ' || chr(160)) AS p FROM model_patterns WHERE length(p) > 0),
pairs AS (
  SELECT t, pattern_id, length(p) AS n, car_brand, country_of_origin, added_on
  FROM (SELECT DISTINCT make_model AS t FROM cur) JOIN patterns ON contains(t, p)
),
now_best AS (FROM pairs QUALIFY row_number() OVER (PARTITION BY t ORDER BY n DESC, pattern_id) = 1),
then_best AS (
  SELECT c.source_file, c.line_no, p.car_brand, p.country_of_origin
  FROM cur c JOIN pairs p ON p.t = c.make_model AND p.added_on <= c.loaded_at
  QUALIFY row_number() OVER (PARTITION BY c.source_file, c.line_no ORDER BY n DESC, pattern_id) = 1
)
SELECT c.source_file, c.line_no, c.make_model, t.car_brand AS brand_then, t.country_of_origin AS origin_then,
       n.car_brand AS brand_now, n.country_of_origin AS origin_now,
       t.car_brand IS DISTINCT FROM n.car_brand OR t.country_of_origin IS DISTINCT FROM n.country_of_origin AS changed
FROM cur c LEFT JOIN then_best t USING (source_file, line_no) LEFT JOIN now_best n ON n.t = c.make_model""")

DELIVERY_BURSTS_SQL = """
WITH d AS (SELECT agency, source_file, loaded_at, min(report_month) AS m FROM theft_reports GROUP BY ALL),
begun AS (
  SELECT *, coalesce(loaded_at - lag(loaded_at) OVER w < INTERVAL 168 HOURS, false) AS goes_on
  FROM d WINDOW w AS (PARTITION BY agency ORDER BY loaded_at)
),
numbered AS (
  SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (PARTITION BY agency ORDER BY loaded_at, source_file ROWS UNBOUNDED PRECEDING) AS burst
  FROM begun
)
SELECT agency, min(loaded_at) AS burst_start, max(loaded_at) AS burst_end, count(*) AS deliveries, count(DISTINCT m) AS months,
       min(m) AS first_month, max(m) AS last_month
FROM numbered GROUP BY agency, burst HAVING count(DISTINCT m) > 1"""

STATE_MODEL_SPECIALITIES_SQL = _with(f"""
, k AS (SELECT {_state_key('state')} AS s, {_plain('make_model')} AS m, thefts FROM corrected
        WHERE thefts IS NOT NULL AND s IS NOT NULL AND m IS NOT NULL)
SELECT s AS state_key, m AS model_key, CAST(sum(thefts) AS BIGINT) AS total_thefts,
       sum(thefts) / nullif(sum(sum(thefts)) OVER (PARTITION BY s), 0) AS state_share,
       sum(sum(thefts)) OVER (PARTITION BY m) / nullif(sum(sum(thefts)) OVER (), 0) AS country_share,
       state_share / nullif(country_share, 0) AS quotient
FROM k GROUP BY s, m""")

THEFT_STATISTICS_TABLE_SQL = SINGLE_BRAND_ATTRIBUTION_SQL.replace(
    "SELECT c.source_file, c.line_no, c.make_model, c.thefts, m.car_brand, m.country_of_origin, m.matched_by", f"""
, r AS (
SELECT CAST(date_trunc('month', c.report_month) AS DATE) AS month, CAST(date_trunc('year', c.report_month) AS DATE) AS year,
       {_state_key('c.state')} AS s, m.country_of_origin AS o, c.thefts, c.agency""") + """
)
SELECT CASE WHEN grouping(month) = 0 THEN 'month' WHEN grouping(year) = 0 THEN 'year' ELSE 'all' END AS period,
       grouping(s) = 0 AS by_state, grouping(o) = 0 AS by_origin, coalesce(month, year) AS period_start, s AS state_key, o AS origin,
       CAST(sum(thefts) AS BIGINT) AS total_thefts, count(DISTINCT agency) AS agencies
FROM r GROUP BY GROUPING SETS ((month, s, o), (month, s), (month, o), (month), (year, s, o), (year, s), (year, o), (year), (s, o), (s), (o), ())
HAVING count(*) > 0"""

# The state of every line at each instant at which something arrives that may change it, then only the changes.
REPORT_LINE_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT source_file, line_no, loaded_at, agency, report_month, make_model, {_int('model_year')} AS y, {_count('thefts')} AS c
  FROM theft_reports WHERE coalesce(state, rank, make_model, model_year, thefts) IS NOT NULL
),
u AS (
  SELECT DISTINCT update_id, agency, report_month, make_model, {_int('model_year')} AS y, {_count('thefts')} AS c, submitted_at
  FROM theft_updates WHERE {_count('thefts')} IS NOT NULL AND {_int('model_year')} IS NOT NULL
),
instants AS (
  SELECT l.source_file, l.line_no, d.loaded_at AS t
  FROM (SELECT DISTINCT source_file, line_no FROM v) l JOIN (SELECT DISTINCT source_file, loaded_at FROM theft_reports) d USING (source_file)
  UNION
  SELECT v.source_file, v.line_no, u.submitted_at
  FROM v JOIN u ON v.agency = u.agency AND v.report_month = u.report_month AND v.make_model = u.make_model AND v.y = u.y
),
delivered AS (
  SELECT i.*, max(d.loaded_at) AS at
  FROM instants i JOIN (SELECT DISTINCT source_file, loaded_at FROM theft_reports) d ON d.source_file = i.source_file AND d.loaded_at <= i.t
  GROUP BY ALL
),
winner AS (
  SELECT d.source_file, d.line_no, d.t, u.c, u.update_id
  FROM delivered d JOIN v ON v.source_file = d.source_file AND v.line_no = d.line_no AND v.loaded_at = d.at
  JOIN u ON v.agency = u.agency AND v.report_month = u.report_month AND v.make_model = u.make_model AND v.y = u.y AND u.submitted_at <= d.t
  QUALIFY row_number() OVER (PARTITION BY d.source_file, d.line_no, d.t ORDER BY u.submitted_at DESC, u.update_id DESC) = 1
),
held AS (
  SELECT d.source_file, d.line_no, d.t, v.agency, v.report_month, v.make_model, v.y,
         CASE WHEN w.update_id IS NULL THEN v.c ELSE w.c END AS c, v.source_file IS NOT NULL AS present
  FROM delivered d LEFT JOIN v ON v.source_file = d.source_file AND v.line_no = d.line_no AND v.loaded_at = d.at
  LEFT JOIN winner w ON w.source_file = d.source_file AND w.line_no = d.line_no AND w.t = d.t
),
changes AS (
  SELECT *, row(present, agency, report_month, make_model, y, c) AS now FROM held
  WINDOW o AS (PARTITION BY source_file, line_no ORDER BY t)
  QUALIFY lag(t) OVER o IS NULL OR now IS DISTINCT FROM lag(now) OVER o
),
ended AS (SELECT *, lead(t) OVER (PARTITION BY source_file, line_no ORDER BY t) AS valid_to FROM changes)
SELECT source_file, line_no, t AS valid_from, valid_to, agency, report_month, make_model, y AS model_year, c AS thefts
FROM ended WHERE present"""

STREAM_CORRECTION_MATCHING_SQL = f"""
SELECT DISTINCT r.source_file, r.line_no, r.loaded_at, u.update_id, u.submitted_at,
       {_count('r.thefts')} AS reported_thefts, {_count('u.thefts')} AS corrected_thefts
FROM theft_reports r JOIN theft_updates u
  ON r.agency = u.agency AND r.report_month = u.report_month AND r.make_model = u.make_model
 AND {_int('r.model_year')} = {_int('u.model_year')} AND {_count('u.thefts')} IS NOT NULL
 AND r.loaded_at BETWEEN u.submitted_at - INTERVAL 2160 HOURS AND u.submitted_at + INTERVAL 2160 HOURS"""

STREAM_SILENT_AGENCY_ALERTS_SQL = """
WITH a AS (SELECT DISTINCT agency, loaded_at AS t FROM theft_reports)
SELECT agency, t AS silent_since, t + INTERVAL 2880 HOURS AS alert_due FROM a
WHERE NOT EXISTS (SELECT 1 FROM a b WHERE b.agency = a.agency AND b.t > a.t AND b.t <= a.t + INTERVAL 2880 HOURS)
  AND a.t + INTERVAL 2880 HOURS < (SELECT max(loaded_at) FROM theft_reports)"""

# What the history says was known just before each run, totalled, and the totals that differ from the run before.
REPORT_REVISION_LOG_SQL = f"""
WITH h AS ({REPORT_LINE_HISTORY_SQL}),
runs AS (
  SELECT unnest(generate_series(date_trunc('month', first), date_trunc('month', last) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS run_at
  FROM (SELECT min(t) AS first, max(t) AS last FROM (SELECT loaded_at AS t FROM theft_reports UNION ALL SELECT submitted_at FROM theft_updates))
),
lines AS (
  SELECT h.*, b.country_of_origin AS origin
  FROM h JOIN (SELECT DISTINCT car_brand, country_of_origin FROM brand_origins WHERE length(car_brand) > 0) b ON contains(h.make_model, b.car_brand)
),
known AS (
  SELECT r.run_at, l.report_month, l.origin, sum(l.thefts) AS total
  FROM runs r JOIN lines l ON l.valid_from < r.run_at AND (l.valid_to IS NULL OR l.valid_to >= r.run_at) GROUP BY ALL
),
every AS (
  SELECT r.run_at, g.report_month, g.origin, k.total, lag(k.total) OVER (PARTITION BY g.report_month, g.origin ORDER BY r.run_at) AS old
  FROM runs r CROSS JOIN (SELECT DISTINCT report_month, origin FROM lines) g
  LEFT JOIN known k ON k.run_at = r.run_at AND k.report_month = g.report_month AND k.origin IS NOT DISTINCT FROM g.origin
)
SELECT run_at, report_month, origin, CAST(old AS BIGINT) AS old_total, CAST(total AS BIGINT) AS new_total
FROM every WHERE old IS DISTINCT FROM total"""
