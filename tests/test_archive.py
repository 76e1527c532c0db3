"""The archive of posts by day: intake of new files, windows and searches through the word lists."""

import datetime as dt
import glob
import random

import pytest

from tidemark.operators import posts as ops
from tidemark.plans import archive, posts
from tidemark.schemas import SUBMISSIONS
from tidemark.sources import day_tables

# Made-up words and posts; case, accents and apostrophes test how words are told apart.
WORDS = ["Great", "greatest", "don't", "DON", "New", "york", "new-york", "Émile", "100", "c++", "_great_", "日本", "ok."]


def made_up_snapshots(spark, n, seed=5):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        post = rng.randrange(n // 2)
        created = dt.datetime(2025, 3, 1 + post % 6, tzinfo=dt.timezone.utc).timestamp() + post
        title, body = (" ".join(rng.choices(WORDS, k=rng.randrange(5))) for _ in range(2))
        community = ("snakes", "Snakes", "birds")[post % 3]
        rows.append((f"p{post}", community, title, rng.choice([body, None]), "u", None, 1, created, 0, "l", None, float(i)))
    return spark.createDataFrame(rows, SUBMISSIONS)


def rows_of(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_each_file_is_taken_in_once(spark, scratch):
    snapshots = made_up_snapshots(spark, 200)
    dumps, root = f"{scratch}/dumps", f"{scratch}/archive"
    snapshots.where("retrieved_utc < 120").write.parquet(dumps)
    archive.take_in(spark, root, dumps, files_at_once=2)
    # Files that were taken in are broken on purpose: reading one again would fail.
    for path in glob.glob(f"{dumps}/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"not a table")
    late = snapshots.where("retrieved_utc >= 120")
    late.write.mode("append").parquet(dumps)
    archive.take_in(spark, root, dumps)
    assert rows_of(archive.read_posts(spark, root)) == rows_of(ops.latest_snapshot(snapshots))
    before = day_tables.versions(spark, root)
    archive.take_in(spark, root, dumps)
    assert day_tables.versions(spark, root) == before
    archive.add_snapshots(spark, root, late)
    assert rows_of(archive.read_posts(spark, root)) == rows_of(ops.latest_snapshot(snapshots))


@pytest.fixture(scope="module")
def filled(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("archive"))
    snapshots = made_up_snapshots(spark, 300, seed=6)
    archive.add_snapshots(spark, root, snapshots)
    return root, ops.latest_snapshot(snapshots)


@pytest.mark.parametrize("terms", [(), ("great",), ("GREAT", "don't"), ("new york",), ("c++", "100"), ("émile", ""), ("++",), ("日本",), ("none",)])
def test_a_search_through_the_lists_equals_one_through_all_texts(spark, filled, terms):
    root, latest = filled
    assert rows_of(archive.search(spark, root, terms)) == rows_of(ops.search_posts(latest, terms))


def test_a_window_reads_only_its_days(spark, scratch):
    snapshots = made_up_snapshots(spark, 100)
    archive.add_snapshots(spark, scratch, snapshots)
    # Files of other days are broken on purpose: reading one would fail.
    for path in glob.glob(f"{scratch}/*/*/day=*/*.parquet"):
        if "day=2025-03-02" not in path and "day=2025-03-03" not in path:
            with open(path, "wb") as file:
                file.write(b"not a table")
    first, last = dt.date(2025, 3, 2), dt.date(2025, 3, 3)
    inside = ops.latest_snapshot(snapshots).where(ops.publish_date().between(dt.datetime(2025, 3, 2), dt.datetime(2025, 3, 3, 23)))
    assert rows_of(archive.read_posts(spark, scratch, first, last)) == rows_of(inside)
    found = archive.search(spark, scratch, ("great",), first, last)
    assert rows_of(found) == rows_of(ops.search_posts(inside, ("great",)))


def test_an_empty_archive_holds_no_posts(spark, scratch):
    archive.add_snapshots(spark, scratch, made_up_snapshots(spark, 4).limit(0))
    assert archive.read_posts(spark, scratch).count() == 0
    assert archive.search(spark, scratch, ("great",)).count() == 0


def test_a_collection_shuffles_no_text_before_its_cap(spark):
    cands = posts.listing(made_up_snapshots(spark, 100), "snakes", ("great",))
    assert not {"title", "selftext"} & set(cands.columns)
    for line in cands._jdf.queryExecution().optimizedPlan().toString().splitlines():
        if "Window " in line:
            assert "selftext" not in line
    latest = ops.latest_snapshot(made_up_snapshots(spark, 100))
    expected = ops.search_posts(ops.filter_community(latest, "snakes"), ("great",))
    fetched = posts.fetch(made_up_snapshots(spark, 100), cands, None)
    assert rows_of(fetched) == rows_of(expected) and len(rows_of(fetched)) > 0
