"""Reference SQL (DuckDB dialect) stating what the core catalogue jobs return.

Each constant is a self-contained query over the raw tables registered as
views under their own names (``app_catalog``, ``app_reviews``). The tests run
them in DuckDB and compare with the Spark jobs. They spell out the same
typing rules as :mod:`storelens.functions` independently, in SQL.
"""


def _trimmed(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def number_rule(x: str) -> str:
    """The number rule: decimal/scientific literal, exact NaN, signed Infinity; else NULL."""
    t = _trimmed(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
        f" THEN TRY_CAST({t} AS DOUBLE)"
        f" WHEN {t} = 'NaN' THEN 'NaN'::DOUBLE"
        f" WHEN {t} IN ('Infinity', '+Infinity') THEN 'Infinity'::DOUBLE"
        f" WHEN {t} = '-Infinity' THEN '-Infinity'::DOUBLE END)"
    )


def readable(x: str) -> str:
    return f"({number_rule(x)} IS NOT NULL)"


def integer_part(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]*)?')"
        f" THEN TRY_CAST(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


def size_value(x: str) -> str:
    inner = (
        f"(CASE WHEN suffix({x}, 'M') THEN replace({x}, 'M', '')"
        f" WHEN suffix({x}, 'G') THEN replace({x}, 'G', '')"
        f" WHEN suffix({x}, 'K') THEN replace({x}, 'K', '') ELSE '0' END)"
    )
    return number_rule(inner)


def euro_price(x: str) -> str:
    p = f"({number_rule(f'substr({x}, 2)')} * 0.9)"
    return (
        f"(CASE WHEN NOT contains({x}, '$') THEN NULL"
        f" WHEN isfinite({p}) THEN round(TRY_CAST(CAST({p} AS VARCHAR) AS DECIMAL(38, 18)), 2)::DOUBLE"
        f" ELSE {p} END)"
    )


MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"


def listing_date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({x}, '({MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}')"
        f" THEN try_strptime({x}, '%B %d, %Y') END)"
    )


COMPLETE = (
    "SELECT * FROM app_catalog WHERE App IS NOT NULL AND Category IS NOT NULL"
    " AND Rating IS NOT NULL AND Reviews IS NOT NULL AND Size IS NOT NULL"
    " AND Installs IS NOT NULL AND Type IS NOT NULL AND Price IS NOT NULL"
    " AND ContentRating IS NOT NULL AND Genres IS NOT NULL AND LastUpdated IS NOT NULL"
    " AND CurrentVer IS NOT NULL AND AndroidVer IS NOT NULL"
)

CLEAN = f"""SELECT App, string_split(Category, ';') AS Category, {number_rule('Rating')} AS Rating,
  {integer_part('Reviews')} AS Reviews, {size_value('Size')} AS Size, Installs, Type,
  {euro_price('Price')} AS Price, ContentRating AS Content_Rating,
  string_split(Genres, ';') AS Genres, {listing_date('LastUpdated')} AS Last_Updated,
  CurrentVer AS Current_Version, AndroidVer AS Minimum_Android_Version
FROM ({COMPLETE})"""

NON_VOID = f"""SELECT App, Translated_Review, Sentiment,
  {number_rule('Sentiment_Polarity')} AS Sentiment_Polarity,
  {number_rule('Sentiment_Subjectivity')} AS Sentiment_Subjectivity
FROM app_reviews
WHERE (Sentiment_Polarity IS NULL OR {readable('Sentiment_Polarity')})
  AND (Sentiment_Subjectivity IS NULL OR {readable('Sentiment_Subjectivity')})
  AND NOT (App IS NULL AND Translated_Review IS NULL AND Sentiment IS NULL
           AND Sentiment_Polarity IS NULL AND Sentiment_Subjectivity IS NULL)"""

REVIEWED = f"""SELECT App, avg(Sentiment_Polarity) AS Average_Sentiment_Polarity
FROM ({NON_VOID}) GROUP BY App"""

APP_SENTIMENT_SQL = f"""SELECT App, avg({number_rule('Sentiment_Polarity')}) AS Average_Sentiment_Polarity
FROM app_reviews GROUP BY App"""

CLEAN_APPS_SQL = CLEAN
COMPLETE_LISTINGS_SQL = COMPLETE
NON_VOID_REVIEWS_SQL = NON_VOID
REVIEWED_APP_SENTIMENT_SQL = REVIEWED

BEST_APPS_SQL = f"""SELECT App, Category, {number_rule('Rating')} AS Rating, Reviews, Size, Installs,
  Type, Price, ContentRating, Genres, LastUpdated, CurrentVer, AndroidVer
FROM ({COMPLETE})
WHERE {number_rule('Rating')} >= 4.0 AND NOT isnan({number_rule('Rating')})
ORDER BY Rating DESC"""

APPS_WITH_SENTIMENT_SQL = f"""SELECT c.*, r.Average_Sentiment_Polarity
FROM ({CLEAN}) c LEFT JOIN ({REVIEWED}) r ON c.App = r.App"""

APP_GENRE_ROWS_SQL = f"""SELECT unnest(Genres) AS Genre, App, Rating FROM ({CLEAN})"""

GENRE_APP_SENTIMENT_MATCHES_SQL = f"""SELECT g.Genre, g.App, g.Rating, r.Average_Sentiment_Polarity
FROM ({APP_GENRE_ROWS_SQL}) g JOIN ({REVIEWED}) r ON g.App = r.App"""

GENRE_METRICS_SQL = f"""SELECT Genre, count(App) AS Count, avg(Rating) AS Average_Rating,
  avg(Average_Sentiment_Polarity) AS Average_Sentiment_Polarity
FROM ({GENRE_APP_SENTIMENT_MATCHES_SQL}) GROUP BY Genre"""

CATEGORY_METRICS_SQL = f"""SELECT Category, count(App) AS Count, avg(Rating) AS Average_Rating,
  avg(Average_Sentiment_Polarity) AS Average_Sentiment_Polarity
FROM (SELECT unnest(c.Category) AS Category, c.App, c.Rating, r.Average_Sentiment_Polarity
      FROM ({CLEAN}) c JOIN ({REVIEWED}) r ON c.App = r.App)
GROUP BY Category"""

GENRE_DISTINCT_APP_METRICS_SQL = f"""SELECT Genre, count(*) AS Rows, count(DISTINCT App) AS Apps
FROM ({GENRE_APP_SENTIMENT_MATCHES_SQL}) GROUP BY Genre"""

REVIEW_COVERAGE_BY_GENRE_SQL = f"""SELECT Genre, count(*) AS Apps, count(r.App) AS Reviewed_Apps,
  count(r.App) / count(*) AS Coverage
FROM (SELECT DISTINCT Genre, App FROM ({APP_GENRE_ROWS_SQL})) g
LEFT JOIN ({REVIEWED}) r USING (App)
GROUP BY Genre"""

RATING_SENTIMENT_CORRELATION_BY_GENRE_SQL = f"""SELECT Genre, count(*) AS Pairs,
  CASE WHEN count(*) >= 2 AND var_samp(Rating) > 0 AND var_samp(Average_Sentiment_Polarity) > 0
       THEN corr(Rating, Average_Sentiment_Polarity) END AS Correlation
FROM ({GENRE_APP_SENTIMENT_MATCHES_SQL})
WHERE isfinite(Rating) AND isfinite(Average_Sentiment_Polarity)
GROUP BY Genre"""

RATING_SENTIMENT_DISAGREEMENT_SQL = f"""SELECT b.App, b.Best_Rating, r.Average_Sentiment_Polarity
FROM (SELECT App, max(CASE WHEN isfinite(Rating) THEN Rating END) AS Best_Rating
      FROM ({CLEAN}) GROUP BY App) b
JOIN ({REVIEWED}) r ON b.App = r.App
WHERE b.Best_Rating >= 4.5 AND isfinite(r.Average_Sentiment_Polarity)
  AND r.Average_Sentiment_Polarity < 0"""

APP_PROFILE_SQL = f"""SELECT c.App, c.Listings, c.Best_Rating, c.Genres,
  coalesce(n.Review_Rows, 0) AS Review_Rows, r.Average_Sentiment_Polarity
FROM (SELECT App, count(*) AS Listings, max(CASE WHEN isfinite(Rating) THEN Rating END) AS Best_Rating,
             list_sort(list_distinct(flatten(list(Genres)))) AS Genres
      FROM ({CLEAN}) GROUP BY App) c
LEFT JOIN (SELECT App, count(*) AS Review_Rows FROM app_reviews GROUP BY App) n ON c.App = n.App
LEFT JOIN ({REVIEWED}) r ON c.App = r.App"""

LISTING_SIZE_VALUES_SQL = f"""SELECT App, Size, {size_value('Size')} AS Size_Value
FROM app_catalog WHERE Size IS NOT NULL"""

LISTING_UPDATE_DATES_SQL = f"""SELECT App, LastUpdated, {listing_date('LastUpdated')} AS Last_Updated
FROM app_catalog WHERE LastUpdated IS NOT NULL"""

LISTING_PRICES_EUR_SQL = f"""SELECT App, Price, {euro_price('Price')} AS Price_EUR
FROM app_catalog WHERE Price IS NOT NULL"""

LISTING_NUMERIC_FIELDS_SQL = f"""SELECT App, {number_rule('Rating')} AS Rating_Value,
  {integer_part('Reviews')} AS Reviews_Value FROM app_catalog"""

LISTING_MULTIVALUE_FIELDS_SQL = """SELECT App, string_split(Category, ';') AS Category_List,
  string_split(Genres, ';') AS Genres_List FROM app_catalog"""
