"""Reference SQL (DuckDB dialect) for the catalogue and review reports.

Self-contained queries over the raw tables registered as views under their
own names; the tests compare each report with its query.
"""

from storelens.plans.core_sql import (
    APP_GENRE_ROWS_SQL,
    CLEAN,

    integer_part,
    listing_date,
    number_rule,
    readable,
)

_FINITE_MEAN = "avg(CASE WHEN isfinite(Rating) THEN Rating END)"

TYPE_METRICS_SQL = f"""SELECT Type, count(*) AS Listings, {_FINITE_MEAN} AS Average_Rating,
  count(Price) AS Priced_Listings, avg(Price) AS Average_Price_EUR
FROM ({CLEAN}) GROUP BY Type"""

CONTENT_RATING_METRICS_SQL = f"""SELECT Content_Rating, count(*) AS Listings,
  count(DISTINCT App) AS Distinct_Apps, {_FINITE_MEAN} AS Average_Rating
FROM ({CLEAN}) GROUP BY Content_Rating"""

INSTALL_TIER_METRICS_SQL = f"""SELECT Installs,
  CASE WHEN regexp_full_match(Installs, '[0-9]+(,[0-9]+)*[+]')
       THEN TRY_CAST(replace(replace(Installs, ',', ''), '+', '') AS BIGINT) END AS Installs_Min,
  count(*) AS Listings, sum(Reviews)::BIGINT AS Total_Reviews, {_FINITE_MEAN} AS Average_Rating
FROM ({CLEAN}) GROUP BY Installs"""

PAID_GENRE_PRICES_SQL = f"""SELECT Genre, count(*) AS Priced_Listings, min(Price) AS Min_Price_EUR,
  max(Price) AS Max_Price_EUR, avg(Price) AS Average_Price_EUR
FROM (SELECT unnest(Genres) AS Genre, Price FROM ({CLEAN}) WHERE Price IS NOT NULL)
GROUP BY Genre"""

MONTHLY_UPDATE_ACTIVITY_SQL = f"""SELECT date_trunc('month', Last_Updated)::DATE AS Month,
  count(*) AS Listings, count(DISTINCT App) AS Distinct_Apps
FROM ({CLEAN}) WHERE Last_Updated IS NOT NULL GROUP BY 1"""

STALE_LISTINGS_SQL = f"""WITH a AS (SELECT App, max(Last_Updated) AS Last_Updated FROM ({CLEAN})
                      WHERE Last_Updated IS NOT NULL GROUP BY App)
SELECT App, Last_Updated,
  date_diff('day', Last_Updated::DATE, (SELECT max(Last_Updated) FROM a)::DATE)::INTEGER AS Days_Stale
FROM a WHERE date_diff('day', Last_Updated::DATE, (SELECT max(Last_Updated) FROM a)::DATE) > 365"""

GENRE_RATING_HISTOGRAM_SQL = f"""SELECT Genre, floor(Rating * 2) / 2 AS Bucket, count(*) AS Listings
FROM ({APP_GENRE_ROWS_SQL}) WHERE isfinite(Rating) GROUP BY 1, 2"""

MIN_ANDROID_VERSION_COUNTS_SQL = """SELECT CASE WHEN regexp_matches(AndroidVer, '^[0-9]')
  THEN regexp_extract(AndroidVer, '^([0-9][0-9.]*)', 1) END AS Min_Version, count(*) AS Listings
FROM app_catalog WHERE AndroidVer IS NOT NULL GROUP BY 1"""

_GENRE_SETS = f"""SELECT list_sort(list_distinct(list_filter(Genres, lambda g: g <> ''))) AS g FROM ({CLEAN})"""

GENRE_PAIR_COUNTS_SQL = f"""SELECT a AS Genre_A, b AS Genre_B, count(*) AS Listings
FROM (SELECT g[i] AS a, g[j] AS b
      FROM ({_GENRE_SETS}) s, range(1, len(g) + 1) r(i), range(1, len(g) + 1) q(j)
      WHERE i < j)
GROUP BY 1, 2"""

CATEGORY_GENRE_CROSSTAB_SQL = f"""SELECT Category, Genre, count(*) AS Listings
FROM (SELECT unnest(Category) AS Category, Genres FROM ({CLEAN})) c,
     (SELECT 1) x, unnest(c.Genres) AS t(Genre)
GROUP BY 1, 2"""

TOP_APPS_PER_GENRE_SQL = f"""SELECT Genre, Rank, App, Rating, Reviews FROM (
  SELECT Genre, App, Rating, Reviews,
    row_number() OVER (PARTITION BY Genre ORDER BY Rating DESC, Reviews DESC NULLS LAST,
                       App COLLATE "binary" ASC)::INTEGER AS Rank
  FROM (SELECT Genre, App, max(CASE WHEN NOT isnan(Rating) THEN Rating END) AS Rating,
               max(Reviews) AS Reviews
        FROM (SELECT unnest(Genres) AS Genre, App, Rating, Reviews FROM ({CLEAN}))
        GROUP BY Genre, App)
  WHERE Rating IS NOT NULL)
WHERE Rank <= 10"""

CATALOG_DUPLICATE_APPS_SQL = """SELECT App, count(*) AS Listings,
  count(DISTINCT (App, Category, Rating, Reviews, Size, Installs, Type, Price, ContentRating,
                  Genres, LastUpdated, CurrentVer, AndroidVer)) AS Distinct_Listings,
  count(DISTINCT Category) AS Categories
FROM app_catalog GROUP BY App HAVING count(*) >= 2"""

APP_REVIEW_COUNTS_SQL = """SELECT App, count(*) AS Review_Rows,
  count(*) / (SELECT count(*) FROM app_reviews) AS Share
FROM app_reviews GROUP BY App"""

REVIEW_LABEL_COUNTS_SQL = """SELECT App,
  count(*) FILTER (WHERE Sentiment = 'Positive') AS Positive,
  count(*) FILTER (WHERE Sentiment = 'Negative') AS Negative,
  count(*) FILTER (WHERE Sentiment = 'Neutral') AS Neutral,
  count(*) FILTER (WHERE Sentiment = 'nan') AS Placeholder,
  count(*) FILTER (WHERE Sentiment IS NULL) AS Missing,
  count(*) FILTER (WHERE Sentiment NOT IN ('Positive', 'Negative', 'Neutral', 'nan')) AS Other
FROM app_reviews GROUP BY App"""

DUPLICATE_REVIEWS_SQL = """SELECT App, Translated_Review, Sentiment, Sentiment_Polarity,
  Sentiment_Subjectivity, count(*) AS Copies
FROM app_reviews GROUP BY ALL HAVING count(*) >= 2"""

ORPHAN_REVIEWS_SQL = """SELECT App, count(*) AS Review_Rows FROM app_reviews
WHERE App NOT IN (SELECT App FROM app_catalog WHERE App IS NOT NULL) GROUP BY App"""

UNREVIEWED_APPS_SQL = """SELECT App, count(*) AS Listings FROM app_catalog
WHERE App NOT IN (SELECT App FROM app_reviews WHERE App IS NOT NULL) GROUP BY App"""

APP_REVIEW_LENGTH_STATS_SQL = """SELECT App, count(*) AS Reviews,
  avg(length(Translated_Review)) AS Average_Length, max(length(Translated_Review))::INTEGER AS Max_Length
FROM app_reviews WHERE Translated_Review IS NOT NULL AND Translated_Review <> 'nan' GROUP BY App"""

REVIEW_WORD_FREQUENCIES_SQL = """SELECT Sentiment, Rank, Word, Occurrences FROM (
  SELECT Sentiment, Word, Occurrences,
    row_number() OVER (PARTITION BY Sentiment ORDER BY Occurrences DESC, Word COLLATE "binary")::INTEGER AS Rank
  FROM (SELECT Sentiment, lower(w) AS Word, count(*) AS Occurrences
        FROM (SELECT Sentiment, unnest(regexp_split_to_array(Translated_Review, '[^\\p{L}]+')) AS w
              FROM app_reviews
              WHERE Sentiment IN ('Positive', 'Negative', 'Neutral') AND Translated_Review IS NOT NULL)
        WHERE w <> '' GROUP BY 1, 2))
WHERE Rank <= 20"""

REVIEW_QUARANTINE_SQL = f"""SELECT *, CASE
  WHEN Translated_Review IS NULL AND Sentiment IS NULL AND Sentiment_Polarity IS NULL
       AND Sentiment_Subjectivity IS NULL THEN 'empty'
  WHEN Translated_Review = 'nan' AND Sentiment = 'nan' AND Sentiment_Polarity = 'nan'
       AND Sentiment_Subjectivity = 'nan' THEN 'placeholder'
  WHEN (Sentiment_Polarity IS NOT NULL AND NOT {readable('Sentiment_Polarity')})
    OR (Sentiment_Subjectivity IS NOT NULL AND NOT {readable('Sentiment_Subjectivity')}) THEN 'bad_number'
  ELSE 'valid' END AS Status
FROM app_reviews"""

CATALOG_QUARANTINE_SQL = f"""SELECT *, CASE
  WHEN App IS NULL OR Category IS NULL OR Rating IS NULL OR Reviews IS NULL OR Size IS NULL
    OR Installs IS NULL OR Type IS NULL OR Price IS NULL OR ContentRating IS NULL OR Genres IS NULL
    OR LastUpdated IS NULL OR CurrentVer IS NULL OR AndroidVer IS NULL THEN 'incomplete'
  WHEN NOT (Rating = 'NaN' OR (regexp_full_match(Rating, '\\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\s*')
            AND {number_rule('Rating')} BETWEEN 1 AND 5)) THEN 'rating'
  WHEN NOT regexp_full_match(Reviews, '[0-9]+') THEN 'reviews'
  WHEN {listing_date('LastUpdated')} IS NULL THEN 'date'
  WHEN NOT (Price = '0' OR regexp_full_match(Price, '[$]([0-9]+[.]?[0-9]*|[.][0-9]+)')) THEN 'price'
  ELSE 'ok' END AS Reason
FROM app_catalog"""

_SIZE_BAD = (
    "(Size IS NOT NULL AND (suffix(Size, 'M') OR suffix(Size, 'G') OR suffix(Size, 'K')) AND "
    + number_rule(
        "(CASE WHEN suffix(Size, 'M') THEN replace(Size, 'M', '') WHEN suffix(Size, 'G') "
        "THEN replace(Size, 'G', '') ELSE replace(Size, 'K', '') END)"
    )
    + " IS NULL)"
)

CATALOG_VALIDATION_REPORT_SQL = f"""SELECT * FROM (
  SELECT 'Rating' AS Column, count(*) FILTER (WHERE Rating IS NULL) AS Null_Values,
         count(*) FILTER (WHERE Rating IS NOT NULL AND {number_rule('Rating')} IS NULL) AS Unparsable_Values
  FROM app_catalog
  UNION ALL
  SELECT 'Reviews', count(*) FILTER (WHERE Reviews IS NULL),
         count(*) FILTER (WHERE Reviews IS NOT NULL AND {integer_part('Reviews')} IS NULL)
  FROM app_catalog
  UNION ALL
  SELECT 'Size', count(*) FILTER (WHERE Size IS NULL), count(*) FILTER (WHERE {_SIZE_BAD})
  FROM app_catalog
  UNION ALL
  SELECT 'Price', count(*) FILTER (WHERE Price IS NULL),
         count(*) FILTER (WHERE contains(Price, '$') AND {number_rule('substr(Price, 2)')} IS NULL)
  FROM app_catalog
  UNION ALL
  SELECT 'LastUpdated', count(*) FILTER (WHERE LastUpdated IS NULL),
         count(*) FILTER (WHERE LastUpdated IS NOT NULL AND {listing_date('LastUpdated')} IS NULL)
  FROM app_catalog)"""

CATALOG_LATEST_PER_APP_SQL = f"""SELECT App, Category, Rating, Reviews, Size, Installs, Type, Price,
  Content_Rating, Genres, Last_Updated, Current_Version, Minimum_Android_Version FROM (
  SELECT *, row_number() OVER (PARTITION BY App ORDER BY Last_Updated DESC NULLS LAST,
                               Reviews DESC NULLS LAST, Category ASC) AS rn
  FROM ({CLEAN})) WHERE rn = 1"""


GENRE_MONTHLY_SENTIMENT_SQL = f"""WITH e AS (
  SELECT App, date_trunc('month', posted_at)::DATE AS Month,
         {number_rule('Sentiment_Polarity')} AS pol
  FROM (SELECT DISTINCT * FROM review_feed)
  WHERE (Sentiment_Polarity IS NULL OR {readable('Sentiment_Polarity')})
    AND (Sentiment_Subjectivity IS NULL OR {readable('Sentiment_Subjectivity')})),
g AS (SELECT DISTINCT App, unnest(Genres) AS Genre FROM ({CLEAN}))
SELECT g.Genre, e.Month, count(*) AS Events, count(DISTINCT e.App) AS Apps,
       avg(pol) AS Average_Sentiment_Polarity
FROM e JOIN g ON e.App = g.App GROUP BY 1, 2"""

GENRE_REVIEW_LABELS_SQL = f"""WITH a AS (
  SELECT App, count(*) FILTER (WHERE Sentiment = 'Positive') AS Positive,
         count(*) FILTER (WHERE Sentiment = 'Negative') AS Negative,
         count(*) FILTER (WHERE Sentiment = 'Neutral') AS Neutral
  FROM app_reviews GROUP BY App),
g AS (SELECT DISTINCT unnest(Genres) AS Genre, App FROM ({CLEAN}))
SELECT g.Genre, count(*) AS Apps, sum(Positive)::BIGINT AS Positive, sum(Negative)::BIGINT AS Negative,
       sum(Neutral)::BIGINT AS Neutral,
       CASE WHEN sum(Positive + Negative + Neutral) > 0
            THEN sum(Negative) / sum(Positive + Negative + Neutral) END AS Negative_Share
FROM g JOIN a ON g.App = a.App GROUP BY g.Genre"""

_CHANGE = ["Category", "Rating", "Reviews", "Size", "Installs", "Type", "Price", "Content_Rating",
           "Genres", "Last_Updated", "Current_Version", "Minimum_Android_Version"]
_ORDER = ["Last_Updated", "Reviews", "Rating", "Size", "Price", "Category", "Genres", "Installs",
          "Type", "Content_Rating", "Current_Version", "Minimum_Android_Version"]
_WINDOW = "PARTITION BY App ORDER BY " + ", ".join(f"{c} ASC NULLS FIRST" for c in _ORDER)
_LAGS = ", ".join(f"lag({c}) OVER ({_WINDOW}) AS p_{c}" for c in _CHANGE)
_FLAGS = ", ".join(f"CASE WHEN p_{c} IS DISTINCT FROM {c} THEN '{c}' END" for c in _CHANGE)

CATALOG_CHANGE_LOG_SQL = f"""SELECT App, p_Last_Updated AS From_Updated, Last_Updated AS To_Updated,
  list_filter([{_FLAGS}], lambda x: x IS NOT NULL) AS Changed_Fields,
FROM (SELECT *, {_LAGS}, row_number() OVER ({_WINDOW}) AS rn
      FROM (SELECT DISTINCT * FROM ({CLEAN}) WHERE Last_Updated IS NOT NULL))
WHERE rn > 1"""
