"""Title search against a scan of all texts."""

from __future__ import annotations

import pytest

from tests.oracle import _key, _norm, duck, rows
from vodlens.operators import search
from vodlens.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_same_titles_as_a_full_scan(spark, scale, sf001, odd):
    folder = sf001 if scale == "sf0.01" else odd
    con = duck(folder)
    con.execute("CREATE TABLE searches AS SELECT unnest(?) AS search", [list(jobs.SEARCHES)])
    want = sorted((tuple(map(_norm, r)) for r in con.sql(search.TITLE_SEARCH_SQL).fetchall()), key=_key)
    assert sorted(rows(jobs.title_search(spark, folder))[1], key=_key) == want
    assert want


def test_rare_words_lead_and_repeated_reviews_count_once(spark):
    movies = spark.createDataFrame([("a", "Blue Sky", None), ("b", "Blue", "a blue, blue sea"), ("c", None, "sea"), ("d", "blue", None)], "id string, title string, description string")
    ratings = spark.createDataFrame([("r1", "c", "Sky!"), ("r1", "c", "Sky!"), ("r2", "x", "sky"), ("r3", "c", None)], "id string, movie_id string, review_text string")
    words = search.title_words(movies, ratings)
    assert {tuple(r) for r in words.where("movie_id = 'c'").collect()} == {("c", "sea", 1), ("c", "sky", 1)}
    index = search.title_index(words)
    found = search.search_titles(index, movies, ["blue SKY sky", "", "nothing"], 2).orderBy("rank").collect()
    assert [(r.search, r.rank, r.movie_id) for r in found] == [("blue SKY sky", 1, "a"), ("blue SKY sky", 2, "c")]
    with pytest.raises(ValueError):
        search.search_titles(index, movies, ["x"], 0)
