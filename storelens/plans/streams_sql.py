"""Reference SQL (DuckDB dialect) for the final state of the streaming feed jobs.

Each query states what a stream's output holds once every feed row has been
consumed; repeated deliveries are identical rows, so ``SELECT DISTINCT``
yields one row per event.
"""

from storelens.plans.core_sql import CLEAN, number_rule, readable

UNIQUE = "SELECT DISTINCT * FROM review_feed"

STREAM_FEED_DEDUP_SQL = UNIQUE

STREAM_LATE_REVIEWS_SQL = f"""SELECT feed_id, App, posted_at, received_at,
  ((epoch_us(received_at) - epoch_us(posted_at)) // 1000000)::BIGINT AS Delay_Seconds
FROM ({UNIQUE})
WHERE (epoch_us(received_at) - epoch_us(posted_at)) // 1000000 > 86400"""

STREAM_APP_SENTIMENT_SQL = f"""SELECT App, count(*) AS Events,
  avg({number_rule('Sentiment_Polarity')}) AS Average_Sentiment_Polarity
FROM ({UNIQUE}) GROUP BY App"""

STREAM_HOURLY_SENTIMENT_SQL = f"""SELECT date_trunc('hour', posted_at) AS Window_Start, Sentiment,
  count(*) AS Events
FROM ({UNIQUE}) WHERE Sentiment IN ('Positive', 'Negative', 'Neutral') GROUP BY 1, 2"""

_SURVIVING = f"""SELECT App, avg({number_rule('Sentiment_Polarity')}) AS Average_Sentiment_Polarity
FROM ({UNIQUE})
WHERE (Sentiment_Polarity IS NULL OR {readable('Sentiment_Polarity')})
  AND (Sentiment_Subjectivity IS NULL OR {readable('Sentiment_Subjectivity')})
GROUP BY App"""

STREAM_GENRE_METRICS_SQL = f"""SELECT Genre, count(App) AS Count, avg(Rating) AS Average_Rating,
  avg(Average_Sentiment_Polarity) AS Average_Sentiment_Polarity
FROM (SELECT unnest(c.Genres) AS Genre, c.App, c.Rating, r.Average_Sentiment_Polarity
      FROM ({CLEAN}) c JOIN ({_SURVIVING}) r ON c.App = r.App)
GROUP BY Genre"""

STREAM_NEGATIVE_REVIEW_WAVES_SQL = f"""SELECT App, min(posted_at) AS Wave_Start, max(posted_at) AS Wave_End, count(*) AS Events
FROM (SELECT App, posted_at, sum(starts) OVER (PARTITION BY App ORDER BY posted_at, feed_id) AS wave
      FROM (SELECT App, posted_at, feed_id,
              coalesce(epoch_us(posted_at) - epoch_us(lag(posted_at) OVER (PARTITION BY App ORDER BY posted_at, feed_id))
                       > 6 * 3600000000, true)::INT AS starts
            FROM ({UNIQUE}) WHERE Sentiment = 'Negative'))
GROUP BY App, wave"""
