"""Reference SQL (DuckDB dialect) stating what the jobs of :mod:`storelens.plans.insights` return."""

from storelens.plans.core_sql import CLEAN, number_rule
from storelens.plans.streams_sql import UNIQUE
from storelens.schemas import CATALOG_COLUMNS, REVIEW_COLUMNS

WEEKLY_REVIEW_CHART_SQL = f"""WITH ranked AS (
  SELECT Week, App, count(*) AS Events, row_number() OVER (PARTITION BY Week ORDER BY count(*) DESC, App) AS Rank
  FROM (SELECT date_trunc('week', posted_at)::DATE AS Week, App FROM ({UNIQUE})) GROUP BY Week, App)
SELECT r.Week, r.Rank, r.App, r.Events, p.Rank AS Previous_Rank
FROM ranked r LEFT JOIN ranked p ON p.App = r.App AND p.Week = r.Week - 7
WHERE r.Rank <= 50"""

# Splitting at double quotes puts every second part inside them; escaped ones are taken out first.
CSV_LOAD_AUDIT_SQL = f"""WITH lines AS (
  SELECT file, line_no, line, starts_with(file, 'apps/') AS of_apps,
    list_sum(list_transform(string_split(replace(line, '\\"', ''), '"'),
      lambda part, i: CASE WHEN i % 2 = 1 THEN length(part) - length(replace(part, ',', '')) ELSE 0 END)) + 1 AS fields
  FROM raw_csv_lines WHERE starts_with(file, 'apps/') OR starts_with(file, 'reviews/'))
SELECT file,
  coalesce(bool_and(line = CASE WHEN of_apps THEN '{",".join(CATALOG_COLUMNS)}' ELSE '{",".join(REVIEW_COLUMNS)}' END)
           FILTER (line_no = 1), false) AS Header_Matches,
  count(*) FILTER (line_no <> 1) AS Records,
  count(*) FILTER (line_no <> 1 AND fields < CASE WHEN of_apps THEN 13 ELSE 5 END) AS Short_Records,
  count(*) FILTER (line_no <> 1 AND fields > CASE WHEN of_apps THEN 13 ELSE 5 END) AS Long_Records,
  max(line_no) - count(DISTINCT line_no) FILTER (line_no > 0) AS Missing_Lines
FROM lines GROUP BY file"""

ORPHAN_REVIEW_REPAIRS_SQL = """WITH listed AS (SELECT App, count(*) AS n FROM app_catalog GROUP BY App)
SELECT o.App, any_value(o.n) AS Review_Rows, count(l.App) AS Candidates,
  first(l.App ORDER BY l.n DESC, l.App) AS Catalog_App
FROM (SELECT App, count(*) AS n FROM app_reviews WHERE App NOT IN (SELECT App FROM listed) GROUP BY App) o
LEFT JOIN listed l ON lower(trim(l.App, ' ')) = lower(trim(o.App, ' '))
GROUP BY o.App"""

FINITE_POLARITY = f"(CASE WHEN isfinite({number_rule('Sentiment_Polarity')}) THEN {number_rule('Sentiment_Polarity')} END)"

UPDATE_SENTIMENT_SHIFT_SQL = f"""SELECT App, Last_Updated,
  count(*) FILTER (early) AS Events_Before, count(*) FILTER (NOT early) AS Events_After,
  avg(p) FILTER (early) AS Polarity_Before, avg(p) FILTER (NOT early) AS Polarity_After
FROM (SELECT App, Last_Updated, {FINITE_POLARITY} AS p, posted_at::DATE < Last_Updated AS early
      FROM ({UNIQUE}) JOIN (SELECT App, max(Last_Updated)::DATE AS Last_Updated FROM ({CLEAN}) GROUP BY App) USING (App))
WHERE p IS NOT NULL AND early IS NOT NULL
GROUP BY App, Last_Updated HAVING bool_or(early) AND NOT bool_and(early)"""

GENRE_COMPLAINT_WORDS_SQL = f"""WITH genre_reviews AS (
  SELECT g.Genre, r.Sentiment = 'Negative' AS negative, r.Translated_Review AS text
  FROM app_reviews r JOIN (SELECT DISTINCT App, unnest(Genres) AS Genre FROM ({CLEAN})) g USING (App)
  WHERE text IS NOT NULL AND r.Sentiment IN ('Positive', 'Negative', 'Neutral'))
SELECT Genre, Word, count(*) FILTER (negative) AS Negative_Reviews, count(*) AS Reviews,
  count(*) FILTER (negative) / count(*)
    / (SELECT avg(t.negative::INT) FROM genre_reviews t WHERE t.Genre = w.Genre) AS Lift
FROM (SELECT Genre, negative, unnest(list_distinct(list_transform(regexp_extract_all(text, '\\p{{L}}+'), lambda x: lower(x)))) AS Word
      FROM genre_reviews) w
GROUP BY Genre, Word HAVING bool_or(negative)"""

RELEASE_RECEPTION_SQL = f"""WITH matched AS (
  SELECT r.release_id, {FINITE_POLARITY} AS p
  FROM ({UNIQUE}) e ASOF JOIN (SELECT App, released_at, max(release_id) AS release_id FROM app_releases GROUP BY ALL) r
    ON e.App = r.App AND e.posted_at >= r.released_at),
received AS (SELECT release_id, count(*) AS n, avg(p) AS mean FROM matched GROUP BY release_id)
SELECT release_id, App, Version, coalesce(n, 0) AS Events, mean AS Average_Sentiment_Polarity,
  lag(mean) OVER (PARTITION BY App ORDER BY released_at, release_id) AS Previous_Sentiment_Polarity
FROM app_releases LEFT JOIN received USING (release_id)"""

_COMPARED = ("App", "Translated_Review", "Sentiment", "Sentiment_Polarity", "Sentiment_Subjectivity", "posted_at")
_CHANGED = ", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _COMPARED)

FEED_ARCHIVE_RECONCILIATION_SQL = f"""SELECT * FROM (
  SELECT coalesce(a.feed_id, f.feed_id) AS feed_id,
    CASE WHEN a.feed_id IS NULL THEN 'missing' WHEN f.feed_id IS NULL THEN 'surplus' ELSE 'altered' END AS Difference,
    CASE WHEN a.feed_id IS NULL OR f.feed_id IS NULL THEN [] ELSE list_filter([{_CHANGED}], lambda x: x IS NOT NULL) END AS Changed_Columns
  FROM review_archive a FULL JOIN ({UNIQUE}) f ON a.feed_id = f.feed_id)
WHERE Difference <> 'altered' OR len(Changed_Columns) > 0"""
