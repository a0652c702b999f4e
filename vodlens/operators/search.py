"""Find titles by what their names, descriptions and reviews say."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Repeats of a word add ever less to a title's score; long texts make each one count for less.
REPEATS, LENGTH = 1.2, 0.75
#: Weights are stored in whole units of a ten-thousandth, so scores and ties do not depend on the order of adding.
UNITS = 10_000

WORD_ENDS = r"[^\p{L}\p{N}]+"


def title_words(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """How often each word stands in the name, description and reviews of a title: ``movie_id``, ``word``, ``times``.

    Each review counts once, however often it was delivered.  Words are
    letters and digits of any script, in lower case.  They are counted within
    tasks first, so the reviews of a very popular title are spread.
    """
    reviews = ratings.where("review_text is not null").groupBy("id").agg(F.first("movie_id").alias("movie_id"), F.first("review_text").alias("text"))
    known = reviews.join(movies.select(F.col("id").alias("movie_id")), "movie_id", "left_semi").select("movie_id", "text")
    texts = movies.select(F.col("id").alias("movie_id"), F.explode(F.array("title", "description")).alias("text")).union(known)
    words = texts.select("movie_id", F.explode(F.split(F.lower("text"), WORD_ENDS)).alias("word")).where("word != ''")
    return words.groupBy("movie_id", "word").agg(F.count("*").alias("times"))


def title_index(words: DataFrame) -> DataFrame:
    """An inverted index of :func:`title_words`: ``word``, ``movie_id`` and what the word adds to the title's score (BM25).

    Store it sorted by ``word``, and a search reads only the parts that have its words.
    """
    lengths = words.groupBy("movie_id").agg(F.sum("times").alias("length"))
    titles = lengths.agg(F.count("*").alias("titles"), F.avg("length").alias("usual"))
    held = words.groupBy("word").agg(F.count("*").alias("holders"))
    rarity = F.log(1 + (F.col("titles") - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    share = F.col("times") * (REPEATS + 1) / (F.col("times") + REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.col("usual")))
    joined = words.join(lengths, "movie_id").join(held, "word").join(F.broadcast(titles))  # one row
    return joined.select("word", "movie_id", F.round(rarity * share * UNITS).cast("long").alias("weight"))


def search_titles(index: DataFrame, movies: DataFrame, searches: Sequence[str], top_n: int = 10) -> DataFrame:
    """The ``top_n`` titles that fit each search best: ``search``, ``rank``, ``movie_id``, ``title``, ``score``.

    A title fits if it has one of the words; each word of a search counts
    once.  Equal scores go by ``movie_id``.
    """
    if top_n < 1:
        raise ValueError(f"top_n must be at least 1, got {top_n!r}")
    spark = index.sparkSession
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(F.split(F.lower("search"), WORD_ENDS))).alias("word")).where("word != ''")
    wanted = [r.word for r in asked.select("word").distinct().collect()]  # as many as the caller has typed
    scores = index.where(F.col("word").isin(wanted)).join(F.broadcast(asked), "word").groupBy("search", "movie_id").agg(F.sum("weight").alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "movie_id")
    found = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)
    return found.join(movies.select(F.col("id").alias("movie_id"), "title"), "movie_id").select("search", "rank", "movie_id", "title", "score")


#: The same by a scan of all texts, for the searches in a table ``searches``.
TITLE_SEARCH_SQL = r"""
WITH reviews AS (SELECT DISTINCT ON (id) movie_id, review_text AS text FROM ratings WHERE review_text IS NOT NULL AND movie_id IN (SELECT id FROM movies)),
texts AS (SELECT id AS movie_id, title AS text FROM movies UNION ALL SELECT id, description FROM movies UNION ALL FROM reviews),
words AS (SELECT movie_id, unnest(regexp_split_to_array(lower(text), '[^\p{L}\p{N}]+')) AS word FROM texts),
t AS (SELECT movie_id, word, count(*) AS n FROM words WHERE word <> '' GROUP BY 1, 2),
l AS (SELECT movie_id, sum(n) AS length FROM t GROUP BY 1),
a AS (SELECT count(*) AS titles, avg(length) AS usual FROM l),
h AS (SELECT word, count(*) AS holders FROM t GROUP BY 1),
w AS (SELECT word, movie_id, CAST(round(ln(1 + (titles - holders + 0.5) / (holders + 0.5)) * (n * 2.2 / (n + 1.2 * (0.25 + 0.75 * length / usual))) * 10000) AS BIGINT) AS weight
      FROM t JOIN l USING (movie_id) JOIN h USING (word), a),
q AS (SELECT DISTINCT search, unnest(regexp_split_to_array(lower(search), '[^\p{L}\p{N}]+')) AS word FROM searches),
s AS (SELECT search, movie_id, CAST(sum(weight) AS BIGINT) AS score FROM q JOIN w USING (word) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, movie_id) AS INTEGER) AS rank FROM s)
SELECT search, rank, movie_id, title, score FROM r JOIN movies ON id = movie_id WHERE rank <= 10
"""
