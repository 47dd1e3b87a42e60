"""DuckDB SQL for the expected results of the word queries."""

from trailmood.plans.shared_sql import (
    LEXICON,
    TWEET_DATE,
    IS_ENGLISH_US_CITY_TWEET,
    scored_tweets_sql,
    tokenized_tweets_sql,
)

TWEET_TOKENS = f"SELECT row_ord, token_no, token FROM {tokenized_tweets_sql()}"

TOKEN_POLARITY = (
    f"SELECT row_ord, token_no, token, polarity FROM {tokenized_tweets_sql()}"
)

TOP_SENTIMENT_WORDS = f"""
SELECT city, polarity,
       row_number() OVER (PARTITION BY city, polarity
                          ORDER BY count(*) DESC, token)::INTEGER AS word_rank,
       token AS word, count(*) AS n_uses
FROM {tokenized_tweets_sql()} WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL AND polarity <> 0
GROUP BY city, polarity, token QUALIFY word_rank <= 5"""

DISTINCTIVE_CITY_WORDS = f"""
SELECT city,
       row_number() OVER (PARTITION BY city
                          ORDER BY round(score, 6) DESC, word)::INTEGER AS word_rank,
       word, n_uses, score
FROM (SELECT *,
             n_uses * ln(count(DISTINCT city) OVER () / count(*) OVER (PARTITION BY word)) AS score
      FROM (SELECT city, token AS word, count(*) AS n_uses
            FROM {tokenized_tweets_sql()} WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL GROUP BY ALL))
QUALIFY word_rank <= 10"""

TRENDING_CITY_WORDS = f"""
WITH used AS (
    SELECT *, {TWEET_DATE} AS local_date FROM tweets WHERE {IS_ENGLISH_US_CITY_TWEET} AND city IS NOT NULL),
daily AS (
    SELECT city, local_date, token AS word, count(DISTINCT row_ord) AS n_tweets
    FROM {tokenized_tweets_sql("used")} GROUP BY ALL)
SELECT d.city, d.local_date, d.word, d.n_tweets, coalesce(sum(e.n_tweets), 0)::BIGINT AS n_before
FROM daily d
LEFT JOIN daily e ON e.city = d.city AND e.word = d.word
                 AND e.local_date BETWEEN d.local_date - 7 AND d.local_date - 1
WHERE d.n_tweets >= 3 AND d.local_date >= (SELECT min(local_date) + 7 FROM used)
GROUP BY ALL HAVING d.n_tweets > n_before"""

LEXICON_USAGE = f"""
SELECT word, l.polarity, in_both, regexp_full_match(word, '[a-z]+') AS matchable,
       count(row_ord) AS n_uses, count(DISTINCT row_ord) AS n_tweets
FROM {LEXICON} l LEFT JOIN {tokenized_tweets_sql()} t ON t.token = l.word AND t.lang = 'en'
GROUP BY word, l.polarity, in_both"""

LEXICON_EXPANSION = f"""
WITH used AS (SELECT row_ord, text, polarity AS mood FROM {scored_tweets_sql()} WHERE lang = 'en')
SELECT *, ln((n_positive + 1) * ((SELECT count(*) FROM used WHERE mood = -1) + 2)
             / ((n_negative + 1) * ((SELECT count(*) FROM used WHERE mood = 1) + 2))) AS weight
FROM (SELECT token AS word, count(DISTINCT row_ord) FILTER (mood = 1) AS n_positive,
             count(DISTINCT row_ord) FILTER (mood = -1) AS n_negative
      FROM {tokenized_tweets_sql("used")} WHERE polarity = 0 GROUP BY token)
WHERE n_positive + n_negative >= 5"""
