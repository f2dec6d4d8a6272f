"""Reference SQL of the named queries, for DuckDB over the same tables.

Each constant states in plain SQL what the query of the same purpose in
``queries`` returns; the tests run both and compare the rows. The tables are
visible under their own names (arrivals, country_codes, happiness_report,
travel_modes, visa_purposes). DuckDB differs from Spark in a few spellings:
its weekday counts Sunday as 0, its cast from double to integer rounds (so
values are truncated first), and ``DATE + INTEGER`` adds days.
"""

from __future__ import annotations

# The columns of the raw arrivals in table order, and whether they are numbers.
_RAW_COLUMNS = {
    "cicid": True, "i94yr": True, "i94mon": True, "i94cit": True, "i94res": True, "i94port": False,
    "arrdate": True, "i94mode": True, "i94addr": False, "depdate": True, "i94bir": True, "i94visa": True,
    "count": True, "dtadfile": False, "visapost": False, "occup": False, "entdepa": False, "entdepd": False,
    "entdepu": False, "matflag": False, "biryear": True, "dtaddto": False, "gender": False, "insnum": False,
    "airline": False, "admnum": True, "fltno": False, "visatype": False,
}

# Raw rows that pass every cleaning rule (NaN counts as null).
_CLEAN = """
    arrdate IS NOT NULL AND NOT isnan(arrdate)
    AND depdate IS NOT NULL AND NOT isnan(depdate)
    AND i94res IS NOT NULL AND NOT isnan(i94res)
    AND i94bir IS NOT NULL AND NOT isnan(i94bir)
    AND gender IS NOT NULL
    AND i94visa IS NOT NULL AND NOT isnan(i94visa)
    AND i94mode IS NOT NULL AND NOT isnan(i94mode)
    AND ((i94mode = 1 AND airline IS NOT NULL) OR (i94mode IN (2, 3, 9) AND airline IS NULL))
    AND depdate - arrdate >= 0
"""

_FACT_COLUMNS = """
    TRY_CAST(trunc(cicid) AS INTEGER) AS id,
    DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER) AS arrival_date,
    DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) AS departure_date,
    TRY_CAST(trunc(i94res) AS INTEGER) AS arrival_country,
    TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
    gender,
    TRY_CAST(trunc(i94visa) AS INTEGER) AS visa_type,
    TRY_CAST(trunc(i94mode) AS INTEGER) AS mode,
    airline,
    TRY_CAST(trunc(depdate - arrdate) AS INTEGER) AS duration
"""

# Common table expressions: fact, happiness_dim, scored (labelled arrivals
# with scores), result, baseline and documents.
_BASE = f"""
WITH fact AS (
  SELECT {_FACT_COLUMNS} FROM arrivals WHERE {_CLEAN}
),
happiness_dim AS (
  SELECT c.id, c.country, h.region, h.happiness_score, h.economy
  FROM country_codes c JOIN happiness_report h ON rtrim(c.country) = rtrim(h.country)
),
scored AS (
  SELECT f.id, f.arrival_date, f.departure_date, f.arrival_country, f.age, f.gender,
         v.visa, m.mode, f.airline, f.duration, d.country, d.region,
         d.happiness_score, d.economy
  FROM fact f
  JOIN happiness_dim d ON f.arrival_country = d.id
  JOIN visa_purposes v ON f.visa_type = v.id
  JOIN travel_modes m ON f.mode = m.id
),
result AS (
  SELECT id, arrival_date, departure_date, arrival_country, age, gender, visa, mode,
         airline, duration, country, region
  FROM scored
),
baseline AS (
  SELECT id, country, happiness_score, economy FROM happiness_dim
  WHERE country = 'United States' ORDER BY id LIMIT 1
),
documents AS (
  SELECT s.id,
         CAST(s.arrival_date AS VARCHAR) || 'T00:00:00' AS arrival_date,
         CAST(s.departure_date AS VARCHAR) || 'T00:00:00' AS departure_date,
         s.age, coalesce(s.gender, 'NA') AS gender, coalesce(s.visa, 'NA') AS visa,
         coalesce(s.mode, 'NA') AS mode, coalesce(s.airline, 'NA') AS airline, s.duration,
         coalesce(s.country, 'NA') AS country, coalesce(s.region, 'NA') AS region,
         CAST(s.happiness_score AS DOUBLE) AS happiness_score,
         CAST(s.economy AS DOUBLE) AS economy,
         CASE WHEN s.happiness_score <= b.happiness_score THEN 'False' ELSE 'True' END AS is_more_happy,
         CASE WHEN s.economy <= b.economy THEN 'False' ELSE 'True' END AS is_better_economy,
         CAST(dayofweek(s.arrival_date) + 1 AS INTEGER) AS day
  FROM scored s CROSS JOIN baseline b
)
"""

CLEAN_ARRIVALS_SQL = _BASE + "SELECT * FROM fact"

HAPPINESS_DIM_SQL = _BASE + "SELECT * FROM happiness_dim"

STAR_RESULT_SQL = _BASE + "SELECT * FROM result"

DOCUMENTS_SQL = _BASE + "SELECT * FROM documents"

BASELINE_SCORES_SQL = _BASE + "SELECT * FROM baseline"

GENDER_TREND_SQL = _BASE + """
SELECT gender, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM documents GROUP BY gender"""

PURPOSE_TREND_SQL = _BASE + "SELECT visa, count(*) AS n FROM documents GROUP BY visa"

WEEKDAY_TREND_SQL = _BASE + "SELECT day, count(*) AS n FROM documents GROUP BY day"

AIRLINE_TREND_SQL = _BASE + """
SELECT airline, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM documents GROUP BY airline"""

AVG_STAY_TREND_SQL = _BASE + """
SELECT visa, count(*) AS n, avg(duration) AS avg_duration FROM documents GROUP BY visa"""

ECONOMY_TREND_SQL = _BASE + """
SELECT is_better_economy, count(*) AS n FROM documents GROUP BY is_better_economy"""

HAPPIER_TREND_SQL = _BASE + "SELECT is_more_happy, count(*) AS n FROM documents GROUP BY is_more_happy"

PURPOSE_SHARE_TREND_SQL = _BASE + """
SELECT visa, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM documents GROUP BY visa"""

DASHBOARD_TRENDS_SQL = _BASE + """
SELECT 'gender' AS trend, gender AS bucket, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share, NULL::DOUBLE AS avg_duration
FROM documents GROUP BY gender
UNION ALL SELECT 'purpose', visa, count(*), NULL, NULL FROM documents GROUP BY visa
UNION ALL SELECT 'weekday', CAST(day AS VARCHAR), count(*), NULL, NULL FROM documents GROUP BY day
UNION ALL SELECT 'airline', airline, count(*), count(*) / sum(count(*)) OVER (), NULL
FROM documents GROUP BY airline
UNION ALL SELECT 'avg_stay', visa, count(*), NULL, avg(duration) FROM documents GROUP BY visa
UNION ALL SELECT 'economy', is_better_economy, count(*), NULL, NULL
FROM documents GROUP BY is_better_economy
UNION ALL SELECT 'happier', is_more_happy, count(*), NULL, NULL FROM documents GROUP BY is_more_happy
UNION ALL SELECT 'purpose_share', visa, count(*), count(*) / sum(count(*)) OVER (), NULL
FROM documents GROUP BY visa"""

ARRIVALS_CUBE_SQL = _BASE + """
SELECT CASE WHEN grouping(gender) = 1 AND grouping(visa) = 1 AND grouping(mode) = 1 THEN 'total'
            ELSE concat_ws('+',
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END,
                 CASE WHEN grouping(visa) = 0 THEN 'visa' END,
                 CASE WHEN grouping(mode) = 0 THEN 'mode' END) END AS level,
       gender, visa, mode, count(*) AS n
FROM documents GROUP BY CUBE (gender, visa, mode)"""

GENDER_BY_PURPOSE_SQL = _BASE + """
SELECT visa, gender, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY visa) AS share_in_visa
FROM documents GROUP BY visa, gender"""

WEEKDAY_BY_PURPOSE_SQL = _BASE + "SELECT visa, day, count(*) AS n FROM documents GROUP BY visa, day"

TOP_AIRLINES_PER_COUNTRY_SQL = _BASE + """
SELECT country, rank_in_country, airline, n, share_in_country FROM (
  SELECT country, airline, count(*) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY country) AS share_in_country,
         CAST(row_number() OVER (PARTITION BY country ORDER BY count(*) DESC, airline) AS INTEGER)
           AS rank_in_country
  FROM documents WHERE mode = 'Air' GROUP BY country, airline
) WHERE rank_in_country <= 3"""

TOP_COUNTRIES_PER_PURPOSE_SQL = _BASE + """
SELECT visa, rank_in_visa, country, n, share_in_visa FROM (
  SELECT visa, country, count(*) AS n,
         count(*) / sum(count(*)) OVER (PARTITION BY visa) AS share_in_visa,
         CAST(row_number() OVER (PARTITION BY visa ORDER BY count(*) DESC, country) AS INTEGER)
           AS rank_in_visa
  FROM documents GROUP BY visa, country
) WHERE rank_in_visa <= 10"""

STAY_LENGTH_BUCKETS_SQL = _BASE + """
SELECT visa, bucket, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY visa) AS share_in_visa
FROM (
  SELECT visa, CASE WHEN duration = 0 THEN '0' WHEN duration <= 3 THEN '1-3'
                    WHEN duration <= 7 THEN '4-7' WHEN duration <= 14 THEN '8-14'
                    WHEN duration <= 30 THEN '15-30' WHEN duration <= 90 THEN '31-90'
                    WHEN duration <= 180 THEN '91-180' WHEN duration <= 365 THEN '181-365'
                    ELSE '366+' END AS bucket
  FROM documents
) GROUP BY visa, bucket"""

AGE_BAND_BY_GENDER_SQL = _BASE + """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, gender, count(*) AS n,
       avg(duration) AS avg_duration
FROM documents GROUP BY 1, 2"""

REGION_ARRIVAL_SHARE_SQL = _BASE + """
SELECT region, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       avg(duration) AS avg_duration,
       CAST(sum(CASE WHEN is_more_happy = 'True' THEN 1 ELSE 0 END) AS BIGINT) AS happier,
       count(DISTINCT country) AS countries
FROM documents GROUP BY region"""

COUNTRIES_RANKED_BY_ARRIVALS_SQL = _BASE + """
SELECT country, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS arrival_rank,
       happiness_score, economy,
       CASE WHEN happiness_score IS NULL THEN 'True'
            WHEN happiness_score <= (SELECT CAST(happiness_score AS DOUBLE) FROM baseline)
            THEN 'False' ELSE 'True' END AS is_more_happy,
       CASE WHEN economy IS NULL THEN 'True'
            WHEN economy <= (SELECT CAST(economy AS DOUBLE) FROM baseline)
            THEN 'False' ELSE 'True' END AS is_better_economy
FROM (SELECT country, count(*) AS n, max(happiness_score) AS happiness_score, max(economy) AS economy
      FROM documents GROUP BY country)"""

HAPPINESS_VS_STAY_CORRELATION_SQL = _BASE + """
, per_country AS (
  SELECT country, avg(duration) AS mean_stay, max(happiness_score) AS h, max(economy) AS e
  FROM documents GROUP BY country
)
SELECT 'happiness_score' AS score, count(h) AS countries,
       CASE WHEN count(h) >= 2 AND var_pop(h) > 0 AND var_pop(CASE WHEN h IS NOT NULL THEN mean_stay END) > 0
            THEN corr(h, mean_stay) END AS pearson
FROM per_country
UNION ALL
SELECT 'economy', count(e),
       CASE WHEN count(e) >= 2 AND var_pop(e) > 0 AND var_pop(CASE WHEN e IS NOT NULL THEN mean_stay END) > 0
            THEN corr(e, mean_stay) END
FROM per_country"""

DURATION_QUANTILES_BY_PURPOSE_SQL = _BASE + """
, counted AS (
  SELECT visa, duration,
         sum(count(*)) OVER (PARTITION BY visa ORDER BY duration) AS cum,
         sum(count(*)) OVER (PARTITION BY visa) AS n
  FROM documents GROUP BY visa, duration
)
SELECT visa, CAST(max(n) AS BIGINT) AS n, min(duration) AS min_duration,
       min(CASE WHEN cum * 4 >= n THEN duration END) AS p25,
       min(CASE WHEN cum * 2 >= n THEN duration END) AS p50,
       min(CASE WHEN cum * 4 >= n * 3 THEN duration END) AS p75,
       max(duration) AS max_duration
FROM counted GROUP BY visa"""

VISITORS_PRESENT_PER_DAY_SQL = _BASE + """
, bounds AS (SELECT min(arrival_date) AS lo, max(departure_date) AS hi FROM result),
days AS (
  SELECT CAST(d AS DATE) AS day FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
)
SELECT day,
       (SELECT count(*) FROM result r WHERE r.arrival_date = days.day) AS arrivals,
       (SELECT count(*) FROM result r WHERE r.departure_date = days.day) AS departures,
       (SELECT count(*) FROM result r
         WHERE (r.arrival_date <= days.day AND days.day < r.departure_date)
            OR (r.arrival_date = r.departure_date AND r.arrival_date = days.day)) AS present
FROM days"""

DAILY_ARRIVALS_ROLLING_WEEK_SQL = _BASE + """
, daily AS (SELECT mode, arrival_date AS day, count(*) AS n FROM result GROUP BY 1, 2),
bounds AS (SELECT mode, min(day) AS lo, max(day) AS hi FROM daily GROUP BY mode),
days AS (
  SELECT mode, CAST(d AS DATE) AS day FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) t(d)
),
filled AS (
  SELECT days.mode, days.day, coalesce(daily.n, 0) AS n
  FROM days LEFT JOIN daily ON days.mode = daily.mode AND days.day = daily.day
)
SELECT mode, day, n,
       CAST(sum(n) OVER (PARTITION BY mode ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS week_total,
       sum(n) OVER (PARTITION BY mode ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0
         AS week_avg
FROM filled"""

MONTHLY_ARRIVALS_CHANGE_SQL = _BASE + """
, monthly AS (
  SELECT country, CAST(date_trunc('month', arrival_date) AS DATE) AS month, count(*) AS n
  FROM result GROUP BY 1, 2
),
bounds AS (SELECT country, min(month) AS lo, max(month) AS hi FROM monthly GROUP BY country),
months AS (
  SELECT country, CAST(m AS DATE) AS month FROM bounds, generate_series(lo, hi, INTERVAL 1 MONTH) t(m)
),
filled AS (
  SELECT months.country, months.month, coalesce(monthly.n, 0) AS n
  FROM months LEFT JOIN monthly ON months.country = monthly.country AND months.month = monthly.month
)
SELECT country, month, n,
       lag(n) OVER (PARTITION BY country ORDER BY month) AS prev_n,
       n - lag(n) OVER (PARTITION BY country ORDER BY month) AS change,
       CASE WHEN lag(n) OVER (PARTITION BY country ORDER BY month) <> 0
            THEN (n - lag(n) OVER (PARTITION BY country ORDER BY month))
                 / lag(n) OVER (PARTITION BY country ORDER BY month) END AS pct_change
FROM filled"""

BASELINE_GAP_PER_COUNTRY_SQL = _BASE + """
SELECT d.id, d.country,
       CAST(d.happiness_score - (SELECT happiness_score FROM baseline) AS DECIMAL(9,5)) AS happiness_gap,
       CAST(d.economy - (SELECT economy FROM baseline) AS DECIMAL(9,5)) AS economy_gap,
       (SELECT count(*) FROM result r WHERE r.arrival_country = d.id) AS arrivals
FROM happiness_dim d"""

ECONOMY_DECILE_ARRIVALS_SQL = _BASE + """
, countries AS (
  SELECT DISTINCT country, economy FROM happiness_dim WHERE economy IS NOT NULL
),
banded AS (
  SELECT country, economy,
         CAST(floor(10 * (row_number() OVER (ORDER BY economy, country) - 1)
                    / count(*) OVER ()) + 1 AS INTEGER) AS band
  FROM countries
)
SELECT b.band, count(DISTINCT (b.country, b.economy)) AS countries,
       min(b.economy) AS min_economy, max(b.economy) AS max_economy,
       count(s.country) AS n, avg(s.duration) AS avg_duration
FROM banded b LEFT JOIN scored s ON s.country = b.country AND s.economy = b.economy
GROUP BY b.band"""

HAPPY_ECONOMY_QUADRANT_SQL = _BASE + """
SELECT is_more_happy, is_better_economy, count(*) AS n,
       count(*) / sum(count(*)) OVER () AS share, avg(duration) AS avg_duration
FROM documents GROUP BY 1, 2"""

SAME_DAY_SHARE_BY_MODE_SQL = _BASE + """
SELECT mode, count(*) AS n, CAST(sum(CASE WHEN duration = 0 THEN 1 ELSE 0 END) AS BIGINT) AS same_day,
       sum(CASE WHEN duration = 0 THEN 1 ELSE 0 END) / count(*) AS same_day_share
FROM documents GROUP BY mode"""

GENDER_SHARE_BY_AIRLINE_SQL = _BASE + """
SELECT airline, gender, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY airline) AS share_in_airline
FROM documents WHERE mode = 'Air' GROUP BY airline, gender"""

RANK_COUNTRIES_BY_SCORE_SQL = """
SELECT country, happiness_score, happiness_rank AS reported_rank,
       CASE WHEN happiness_score IS NOT NULL THEN
         CAST(1 + (SELECT count(*) FROM happiness_report o WHERE o.happiness_score > h.happiness_score)
              AS INTEGER) END AS computed_rank,
       coalesce(happiness_rank = CASE WHEN happiness_score IS NOT NULL THEN
         1 + (SELECT count(*) FROM happiness_report o WHERE o.happiness_score > h.happiness_score) END,
         false) AS rank_agrees
FROM happiness_report h"""

FACT_BY_PERIOD_SQL = f"""
SELECT CAST(i94yr AS INTEGER) AS period_year, CAST(i94mon AS INTEGER) AS period_month,
       count(*) AS rows,
       min(DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER)) AS min_arrival,
       max(DATE '1960-01-01' + TRY_CAST(floor(arrdate) AS INTEGER)) AS max_arrival
FROM arrivals WHERE {_CLEAN} GROUP BY 1, 2"""

# Latest version per record id: greatest filing date (null oldest); among
# different rows with that date the greatest departure (null and NaN lowest),
# then the greatest arrival, then the remaining columns (null lowest).
def _newest_first(column: str) -> str:
    """Descending order of one column: numbers and text, then NaN, then null."""
    if not _RAW_COLUMNS[column]:
        return f'"{column}" DESC NULLS LAST'
    return f'CASE WHEN isnan("{column}") THEN 1 WHEN "{column}" IS NULL THEN 2 ELSE 0 END, "{column}" DESC'


#: Rank 1 is the latest version of a record; copies of a row count once.
_RANKED_VERSIONS = f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cicid ORDER BY
    {", ".join(_newest_first(c) for c in ["dtadfile", "depdate", "arrdate", *_RAW_COLUMNS])}) AS rn
  FROM (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL)
)"""

LATEST_RECORDS_SQL = f"""
WITH {_RANKED_VERSIONS}
SELECT cicid, i94yr, i94mon, i94res, arrdate, depdate, i94bir, gender, i94visa, i94mode,
       airline, dtadfile
FROM ranked WHERE rn = 1"""

#: The common table expressions over the latest version of each record instead of all arrivals.
_LATEST_BASE = _BASE.replace("FROM arrivals WHERE", "FROM ranked WHERE rn = 1 AND").replace(
    "WITH fact", f"WITH {_RANKED_VERSIONS},\nfact"
)

LATEST_DOCUMENTS_SQL = _LATEST_BASE + "SELECT * FROM documents"

# Country, lowest and highest age in a released row, from most to least detail.
_AGE_BAND = "CAST(floor(age / 10) * 10 AS INTEGER)"
_DETAIL = [
    ("country", "age", "age"),
    ("country", _AGE_BAND, f"{_AGE_BAND} + 9"),
    ("NULL", _AGE_BAND, f"{_AGE_BAND} + 9"),
    ("NULL", "NULL", "NULL"),
]

#: Groups of at least ten, level by level; each level sees the rows that the one before left.
ANONYMOUS_EXTRACT_SQL = _LATEST_BASE + """,
left_0 AS (SELECT *, CAST(date_trunc('month', arrival_date) AS DATE) AS month, 0 AS alike FROM result)""" + "".join(
    f""",
left_{level} AS (
  SELECT * REPLACE (count(*) OVER (PARTITION BY month, {country}, region, {low}, gender, visa, mode) AS alike)
  FROM left_{level - 1} WHERE alike < 10
)"""
    for level, (country, low, _) in enumerate(_DETAIL, 1)
) + "\nUNION ALL".join(
    f"""
SELECT month, {country} AS country, region, {low} AS age_from, {high} AS age_to, gender, visa, mode,
  {level} AS level, duration FROM left_{level} WHERE alike >= 10"""
    for level, (country, low, high) in enumerate(_DETAIL, 1)
)

VERSION_HISTORY_SQL = f"""
WITH versions AS (SELECT DISTINCT * FROM arrivals WHERE cicid IS NOT NULL),
numbered AS (
  SELECT *, CAST(row_number() OVER oldest_first AS INTEGER) AS version,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}')
         THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END AS valid_from,
    {", ".join(f'lag("{c}") OVER oldest_first AS "before_{c}"' for c in _RAW_COLUMNS)}
  FROM (SELECT *, {", ".join(f'CASE WHEN "{c}" IS NULL THEN 0 {f'WHEN isnan("{c}") THEN 1' if num else ""} ELSE 2 END AS "rank_{c}"'
                             for c, num in _RAW_COLUMNS.items())} FROM versions)
  WINDOW oldest_first AS (PARTITION BY cicid ORDER BY
    {", ".join(f'"rank_{c}", "{c}"' for c in ["dtadfile", "depdate", "arrdate", *_RAW_COLUMNS])})
)
SELECT cicid, i94yr, i94mon, i94res, arrdate, depdate, i94bir, gender, i94visa, i94mode, airline, dtadfile,
  version, valid_from, lead(valid_from) OVER later AS valid_to,
  lead(version) OVER later IS NULL AS is_current,
  CASE WHEN version = 1 THEN '' ELSE concat_ws(',',
    {", ".join(f"""CASE WHEN "{c}" IS DISTINCT FROM "before_{c}" THEN '{c}' END""" for c in _RAW_COLUMNS)}) END AS changed
FROM numbered WINDOW later AS (PARTITION BY cicid ORDER BY version)"""

STAY_SURVIVAL_SQL = f"""
WITH {_RANKED_VERSIONS},
known AS (
  SELECT visa, floor(arrdate) AS arrived, CASE WHEN NOT isnan(depdate) THEN floor(depdate) END AS gone,
    CASE WHEN regexp_full_match(dtadfile, '[0-9]{{8}}')
         THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) - DATE '1960-01-01' END AS filed
  FROM ranked JOIN visa_purposes ON i94visa = id WHERE rn = 1 AND arrdate IS NOT NULL AND NOT isnan(arrdate)
),
stays AS (
  SELECT visa, coalesce(gone <= last, false) AS has_left, CASE WHEN gone <= last THEN gone ELSE last END - arrived AS days
  FROM known, (SELECT max(filed) AS last FROM known)
),
per_day AS (
  SELECT visa, days, count(*) AS n, count(*) FILTER (has_left) AS departed FROM stays WHERE days >= 0 GROUP BY ALL
),
risks AS (
  SELECT *, sum(n) OVER (PARTITION BY visa ORDER BY days DESC) AS at_risk FROM per_day
)
SELECT visa, CAST(days AS INTEGER) AS days, CAST(at_risk AS BIGINT) AS at_risk, departed,
  product(1 - departed / at_risk) OVER (PARTITION BY visa ORDER BY days) AS still_present
FROM risks WHERE departed > 0"""

REPEATED_RECORDS_SQL = """
WITH distinct_rows AS (
  SELECT cicid, count(*) AS k FROM arrivals GROUP BY ALL
)
SELECT cicid, CAST(sum(k) AS BIGINT) AS rows, count(*) AS distinct_rows,
       CAST(sum(k) - count(*) AS BIGINT) AS copies
FROM (SELECT * , count(*) AS k FROM arrivals GROUP BY ALL) GROUP BY cicid HAVING sum(k) > 1"""

QUARANTINE_SQL = """
SELECT cicid, arrdate, depdate, i94res, i94bir, gender, i94visa, i94mode, airline,
  CASE WHEN arrdate IS NULL OR isnan(arrdate) OR depdate IS NULL OR isnan(depdate)
         OR i94res IS NULL OR isnan(i94res) OR i94bir IS NULL OR isnan(i94bir)
         OR gender IS NULL OR i94visa IS NULL OR isnan(i94visa)
         OR i94mode IS NULL OR isnan(i94mode) THEN 'missing_value'
       WHEN NOT ((i94mode = 1 AND airline IS NOT NULL) OR (i94mode IN (2, 3, 9) AND airline IS NULL))
         THEN 'mode_airline'
       WHEN depdate - arrdate < 0 THEN 'negative_stay' END AS reason
FROM arrivals WHERE NOT coalesce(""" + _CLEAN + """, false)"""

CLEANING_FUNNEL_SQL = _BASE + """
, counts AS (
  SELECT
    (SELECT count(*) FROM arrivals) AS raw,
    (SELECT count(*) FROM arrivals WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)
       AND depdate IS NOT NULL AND NOT isnan(depdate) AND i94res IS NOT NULL AND NOT isnan(i94res)
       AND i94bir IS NOT NULL AND NOT isnan(i94bir) AND gender IS NOT NULL
       AND i94visa IS NOT NULL AND NOT isnan(i94visa) AND i94mode IS NOT NULL AND NOT isnan(i94mode))
      AS complete,
    (SELECT count(*) FROM arrivals WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)
       AND depdate IS NOT NULL AND NOT isnan(depdate) AND i94res IS NOT NULL AND NOT isnan(i94res)
       AND i94bir IS NOT NULL AND NOT isnan(i94bir) AND gender IS NOT NULL
       AND i94visa IS NOT NULL AND NOT isnan(i94visa) AND i94mode IS NOT NULL AND NOT isnan(i94mode)
       AND ((i94mode = 1 AND airline IS NOT NULL) OR (i94mode IN (2, 3, 9) AND airline IS NULL)))
      AS mode_airline,
    (SELECT count(*) FROM fact) AS fact,
    (SELECT count(*) FROM result) AS joined,
    (SELECT count(*) FROM documents) AS documents
)
SELECT 1 AS step, 'raw' AS stage, raw AS rows, 0 AS dropped FROM counts
UNION ALL SELECT 2, 'complete', complete, raw - complete FROM counts
UNION ALL SELECT 3, 'mode_airline', mode_airline, complete - mode_airline FROM counts
UNION ALL SELECT 4, 'fact', fact, mode_airline - fact FROM counts
UNION ALL SELECT 5, 'joined', joined, fact - joined FROM counts
UNION ALL SELECT 6, 'documents', documents, joined - documents FROM counts"""

UNMATCHED_COUNTRY_CODES_SQL = _BASE + """
SELECT f.arrival_country, (SELECT c.country FROM country_codes c WHERE c.id = f.arrival_country) AS code_name,
       count(*) AS lost_arrivals
FROM fact f
WHERE NOT EXISTS (SELECT 1 FROM happiness_dim d WHERE d.id = f.arrival_country)
GROUP BY f.arrival_country"""

NAME_MATCH_REPORT_SQL = """
SELECT h.country,
       EXISTS (SELECT 1 FROM country_codes c WHERE c.country = h.country) AS exact,
       EXISTS (SELECT 1 FROM country_codes c WHERE rtrim(c.country) = rtrim(h.country)) AS rtrim,
       EXISTS (SELECT 1 FROM country_codes c WHERE lower(trim(c.country)) = lower(trim(h.country)))
         AS normalized,
       (SELECT count(*) FROM country_codes c WHERE rtrim(c.country) = rtrim(h.country)) AS codes_rtrim
FROM happiness_report h"""

DUPLICATE_DIMENSION_KEYS_SQL = _BASE + """
SELECT 'happiness_dim' AS dimension, id, count(*) AS occurrences FROM happiness_dim
GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'mode_dim', id, count(*) FROM travel_modes GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'visa_dim', id, count(*) FROM visa_purposes GROUP BY id HAVING count(*) > 1"""

TEXT_LENGTH_VIOLATIONS_SQL = _BASE + """
, vals AS (
  SELECT 'immigration_fact' AS table_name, 'gender' AS column_name, gender AS value, 1 AS lim FROM fact
  UNION ALL SELECT 'immigration_fact', 'airline', airline, 5 FROM fact
  UNION ALL SELECT 'country', 'country', country, 50 FROM country_codes
  UNION ALL SELECT 'happiness', 'country', country, 30 FROM happiness_report
  UNION ALL SELECT 'happiness', 'region', region, 50 FROM happiness_report
  UNION ALL SELECT 'happiness_dim', 'country', country, 80 FROM happiness_dim
  UNION ALL SELECT 'happiness_dim', 'region', region, 80 FROM happiness_dim
  UNION ALL SELECT 'mode_dim', 'mode', mode, 20 FROM travel_modes
  UNION ALL SELECT 'visa_dim', 'visa', visa, 20 FROM visa_purposes
)
SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length, count(*) AS rows
FROM vals WHERE length(value) > lim GROUP BY 1, 2, 3"""

CODE_DOMAIN_CHECK_SQL = """
SELECT 'i94mode' AS column_name, i94mode AS value, count(*) AS rows FROM arrivals
WHERE i94mode IS NOT NULL AND NOT isnan(i94mode)
  AND i94mode NOT IN (SELECT CAST(id AS DOUBLE) FROM travel_modes) GROUP BY 2
UNION ALL
SELECT 'i94visa', i94visa, count(*) FROM arrivals
WHERE i94visa IS NOT NULL AND NOT isnan(i94visa)
  AND i94visa NOT IN (SELECT CAST(id AS DOUBLE) FROM visa_purposes) GROUP BY 2
UNION ALL
SELECT 'i94res', i94res, count(*) FROM arrivals
WHERE i94res IS NOT NULL AND NOT isnan(i94res)
  AND i94res NOT IN (SELECT CAST(id AS DOUBLE) FROM country_codes) GROUP BY 2"""

LATE_FILED_ARRIVALS_SQL = """
SELECT filed_year, filed_month, arrival_year, arrival_month, count(*) AS rows FROM (
  SELECT CAST(i94yr AS INTEGER) AS filed_year, CAST(i94mon AS INTEGER) AS filed_month,
         CAST(year(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) AS INTEGER) AS arrival_year,
         CAST(month(DATE '1960-01-01' + CAST(floor(arrdate) AS INTEGER)) AS INTEGER) AS arrival_month
  FROM arrivals WHERE arrdate IS NOT NULL AND NOT isnan(arrdate)
)
WHERE arrival_year * 12 + arrival_month < filed_year * 12 + filed_month
GROUP BY 1, 2, 3, 4"""

RAW_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) AS rows,
       CAST(count(*) - count("{c}") AS BIGINT) AS nulls,
       CAST({f'sum(CASE WHEN isnan("{c}") THEN 1 ELSE 0 END)' if num else '0'} AS BIGINT) AS nans,
       CAST({'0' if num else f"sum(CASE WHEN rtrim(\"{c}\") = '' THEN 1 ELSE 0 END)"} AS BIGINT) AS blanks,
       count(DISTINCT "{c}") AS distinct_values
FROM arrivals"""
    for c, num in _RAW_COLUMNS.items()
)

LOOKUP_ROW_COUNTS_SQL = """
SELECT 'country' AS table_name, count(*) AS row_count FROM country_codes
UNION ALL SELECT 'happiness', count(*) FROM happiness_report
UNION ALL SELECT 'mode_dim', count(*) FROM travel_modes
UNION ALL SELECT 'visa_dim', count(*) FROM visa_purposes"""

STAR_TABLE_COUNTS_SQL = _BASE + """
SELECT table_name, row_count, row_count > 0 AS passed FROM (
  SELECT 'happiness' AS table_name, (SELECT count(*) FROM happiness_report) AS row_count
  UNION ALL SELECT 'country', (SELECT count(*) FROM country_codes)
  UNION ALL SELECT 'mode_dim', (SELECT count(*) FROM travel_modes)
  UNION ALL SELECT 'visa_dim', (SELECT count(*) FROM visa_purposes)
  UNION ALL SELECT 'happiness_dim', (SELECT count(*) FROM happiness_dim)
  UNION ALL SELECT 'immigration_fact', (SELECT count(*) FROM fact)
  UNION ALL SELECT 'result', (SELECT count(*) FROM result)
)"""

PUBLISHED_DOCUMENT_COUNT_SQL = _BASE + """
SELECT count(*) AS documents, count(*) >= 1 AS passed FROM documents"""

#: Travellers whose latest version shows them here after their due date, on the latest filing day.
OVERDUE_TRAVELLERS_SQL = f"""
WITH {_RANKED_VERSIONS},
clock AS (
  SELECT max(CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)) AS today
  FROM arrivals WHERE regexp_full_match(dtadfile, '[0-9]{{8}}')
),
travellers AS (
  SELECT cicid, DATE '1960-01-01' + TRY_CAST(floor(depdate) AS INTEGER) AS departure,
         CASE WHEN regexp_full_match(dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END AS due
  FROM ranked WHERE rn = 1
)
SELECT cicid, due, CASE WHEN departure <= today THEN departure END AS departed
FROM travellers, clock WHERE due < today AND (departure IS NULL OR departure > due)"""

OVERSTAY_REPORT_SQL = _BASE + f"""
, limited AS (
  SELECT v.visa,
         DATE '1960-01-01' + TRY_CAST(floor(a.depdate) AS INTEGER) AS departure_date,
         CASE WHEN regexp_full_match(a.dtaddto, '[0-9]{{8}}')
              THEN CAST(try_strptime(a.dtaddto, '%m%d%Y') AS DATE) END AS admitted_until
  FROM arrivals a
  JOIN happiness_dim d ON TRY_CAST(trunc(a.i94res) AS INTEGER) = d.id
  JOIN visa_purposes v ON TRY_CAST(trunc(a.i94visa) AS INTEGER) = v.id
  JOIN travel_modes m ON TRY_CAST(trunc(a.i94mode) AS INTEGER) = m.id
  WHERE {_CLEAN}
)
SELECT visa, count(*) AS arrivals,
       count(*) FILTER (WHERE admitted_until IS NULL) AS duration_of_status,
       count(*) FILTER (WHERE admitted_until IS NOT NULL) AS dated,
       count(*) FILTER (WHERE departure_date - admitted_until > 0) AS overstays,
       CASE WHEN count(admitted_until) > 0
            THEN count(*) FILTER (WHERE departure_date - admitted_until > 0) / count(admitted_until) END
         AS overstay_share,
       avg(CASE WHEN departure_date - admitted_until > 0 THEN departure_date - admitted_until END)
         AS avg_overstay_days,
       CAST(max(CASE WHEN departure_date - admitted_until > 0 THEN departure_date - admitted_until END)
            AS INTEGER) AS max_overstay_days
FROM limited GROUP BY visa"""

PORT_TRAFFIC_BY_MONTH_SQL = """
SELECT CAST(i94yr AS INTEGER) AS period_year, CAST(i94mon AS INTEGER) AS period_month,
       i94port AS port, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY i94yr, i94mon) AS share,
       CAST(rank() OVER (PARTITION BY i94yr, i94mon ORDER BY count(*) DESC) AS INTEGER) AS rank_in_month
FROM arrivals GROUP BY i94yr, i94mon, i94port"""

_LABELLED_EXTRA = _BASE + f"""
, labelled AS (
  SELECT v.visa, a.i94addr AS state, a.visatype, a.airline,
         TRY_CAST(trunc(a.depdate - a.arrdate) AS INTEGER) AS duration
  FROM arrivals a
  JOIN happiness_dim d ON TRY_CAST(trunc(a.i94res) AS INTEGER) = d.id
  JOIN visa_purposes v ON TRY_CAST(trunc(a.i94visa) AS INTEGER) = v.id
  JOIN travel_modes m ON TRY_CAST(trunc(a.i94mode) AS INTEGER) = m.id
  WHERE {_CLEAN}
)
"""

DESTINATION_STATE_SHARE_SQL = _LABELLED_EXTRA + """
SELECT state, count(*) AS n, count(*) / sum(count(*)) OVER () AS share,
       avg(duration) AS avg_duration, count(DISTINCT airline) AS airlines
FROM labelled GROUP BY state"""

VISA_CLASS_MIX_SQL = _LABELLED_EXTRA + """
SELECT visa, visatype, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY visa) AS share_in_visa,
       count(*) OVER (PARTITION BY visatype) AS purposes
FROM labelled GROUP BY visa, visatype"""
