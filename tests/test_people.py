"""Relational jobs on people and scores: reference SQL where the result is fixed, properties
where it is random or open."""

from __future__ import annotations

import math
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from logweave.operators import sampling
from logweave.plans import people as P
from tests.oracle import assert_same, duck, rows_of_spark

PEOPLE_COLS = ["id", "name", "age", "height", "friends"]

EXACT = [
    (P.run_adult_tall_people, P.ADULT_TALL_PEOPLE_SQL, PEOPLE_COLS),
    (P.run_people_reshape, P.PEOPLE_RESHAPE_SQL,
     ["person_id", "person_name", "age_next", "age_plus_two", "one"]),
    (P.run_explode_friends, P.EXPLODE_FRIENDS_SQL, ["id", "name", "age", "friend", "position"]),
    (P.run_people_with_scores, P.PEOPLE_WITH_SCORES_SQL,
     ["name", "id", "age", "height", "score_id", "score"]),
    (P.run_people_left_scores, P.PEOPLE_LEFT_SCORES_SQL,
     ["name", "id", "age", "height", "score_id", "score"]),
    (P.run_mean_age_by_height, P.MEAN_AGE_BY_HEIGHT_SQL, ["height", "mean_age"]),
    (P.run_people_profile, P.PEOPLE_PROFILE_SQL,
     ["column_name", "count", "mean", "stddev", "min", "max"]),
    (P.run_people_total_row, P.PEOPLE_TOTAL_ROW_SQL, ["label", "age_sum", "height_sum"]),
    (P.run_distinct_people, P.DISTINCT_PEOPLE_SQL, PEOPLE_COLS),
    (P.run_scores_ranked, P.SCORES_RANKED_SQL, ["position", "id", "name", "score", "age"]),
    (P.run_oldest_people, P.OLDEST_PEOPLE_SQL, ["id", "name", "age"]),
    (P.run_people_by_age, P.PEOPLE_BY_AGE_SQL, ["position", "id", "name", "age", "height"]),
    (P.run_union_names_ages, P.UNION_NAMES_AGES_SQL, ["name", "age"]),
    (P.run_common_names_ages, P.COMMON_NAMES_AGES_SQL, ["name", "age"]),
    (P.run_people_not_in_scores, P.PEOPLE_NOT_IN_SCORES_SQL, ["name", "age"]),
    (P.run_people_csv_roundtrip, P.PEOPLE_CSV_ROUNDTRIP_SQL, PEOPLE_COLS),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("run,sql,cols", EXACT, ids=[e[0].__name__ for e in EXACT])
def test_matches_sql(spark, request, which, run, sql, cols):
    folder = request.getfixturevalue(which)
    assert_same(run(spark, folder), duck(folder), sql, cols)


def _multiset(rows):
    out = {}
    for r in rows:
        out[r] = out.get(r, 0) + 1
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_dedupe_keeps_one_real_row_per_age(spark, request, which):
    folder = request.getfixturevalue(which)
    people = spark.read.parquet(f"{folder}/people.parquet")
    got = rows_of_spark(P.run_people_dedupe_by_age(spark, folder))
    real = set(rows_of_spark(people))
    assert all(r in real for r in got)
    ages = [r[2] for r in got]
    assert len(ages) == len(set(ages)) == people.select("age").distinct().count()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_any_ten_people(spark, request, which):
    folder = request.getfixturevalue(which)
    people = spark.read.parquet(f"{folder}/people.parquet")
    got = _multiset(rows_of_spark(P.run_any_ten_people(spark, folder)))
    have = _multiset(rows_of_spark(people))
    assert sum(got.values()) == min(10, people.count())
    assert all(have.get(r, 0) >= n for r, n in got.items())


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_split_is_complete_disjoint_and_repeatable(spark, request, which):
    folder = request.getfixturevalue(which)
    people = spark.read.parquet(f"{folder}/people.parquet")
    split = P.run_split_people(spark, folder)
    rows = rows_of_spark(split)
    n = len(rows)
    assert _multiset(r[:-1] for r in rows) == _multiset(rows_of_spark(people))
    share = sum(1 for r in rows if r[-1] == 0) / n
    assert abs(share - 0.3) <= 4 * math.sqrt(0.21 / n)
    assert sorted(rows, key=str) == sorted(rows_of_spark(P.run_split_people(spark, folder)), key=str)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sample_is_a_subset_of_about_half(spark, request, which):
    folder = request.getfixturevalue(which)
    people = spark.read.parquet(f"{folder}/people.parquet")
    n = people.count()
    got = _multiset(rows_of_spark(P.run_sample_people(spark, folder)))
    have = _multiset(rows_of_spark(people))
    assert all(have.get(r, 0) >= k for r, k in got.items())
    assert abs(sum(got.values()) - n / 2) <= 4 * math.sqrt(n / 4)


def test_stored_rows_are_drawn_without_a_shuffle(spark, scratch_dir):
    spark.range(20_000).selectExpr("id % 50 AS id", "'x' AS name").repartition(3).write.parquet(f"{scratch_dir}/rows")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    drawn = []
    try:
        for size in ("128MB", "2KB"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            rows = spark.read.parquet(f"{scratch_dir}/rows")
            part = sampling.with_split_part(rows, [0.3, 0.7], 3)
            assert "Exchange" not in part._jdf.queryExecution().executedPlan().toString()
            drawn.append(part.select("_metadata.file_name", "_metadata.row_index", "part").collect())
            assert abs(sampling.sample(rows, 0.5, 3).count() - 10_000) < 300
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(drawn[0]) == sorted(drawn[1])
    first, second = sampling.split(spark.read.parquet(f"{scratch_dir}/rows"), [0.3, 0.7], 3)
    assert first.count() + second.count() == 20_000


def test_dedupe_keeps_the_first_in_order(spark):
    people = spark.createDataFrame([(1, 30, "b"), (2, 30, "a"), (3, None, "c"), (4, None, "d")],
                                   "id long, age int, name string")
    got = P.dedupe_by(people, ["age"], [F.asc("name")])
    assert got.columns == people.columns and {r.id for r in got.collect()} == {2, 3}


def test_keyed_split_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "k")
    a = sampling.with_split_part(df.repartition(3), [0.3, 0.7], 11, key="k")
    b = sampling.with_split_part(df.repartition(7), [0.3, 0.7], 11, key="k")
    assert sorted(rows_of_spark(a)) == sorted(rows_of_spark(b))
    parts = sampling.split(df, [0.3, 0.7], 11, key="k")
    assert parts[0].count() + parts[1].count() == 5000
    assert parts[0].join(parts[1], "k").count() == 0


def test_small_fixtures(spark):
    # the inline tables of the original examples
    people = spark.createDataFrame([(1, "a", 29, 170, None), (2, "b", 30, 165, None),
                                    (3, "c", 30, 165, None)], P.PEOPLE_SCHEMA)
    people2 = spark.createDataFrame([(4, "a2", 29, 170, None), (5, "b2", 30, 165, None),
                                     (6, "c2", 30, 165, None)], P.PEOPLE_SCHEMA)
    scores = spark.createDataFrame([(1, "a", 85, None), (2, "d", 90, None), (3, "e", 95, None)],
                                   "id bigint, name string, score int, age int")
    assert P.adult_tall_people(people).count() == 1
    assert P.dedupe_by(people, ["age"]).count() == 2
    assert P.dedupe_by(people, ["age", "height"]).count() == 2
    cols = ["name", "age", "height"]
    assert people.select(cols).subtract(people2.select(cols)).count() == 3
    assert people.select(cols).union(people2.select(cols)).count() == 6
    assert people.select(cols).intersect(people2.select(cols)).count() == 0
    assert P.people_with_scores(people2, scores).count() == 0
    assert P.people_with_scores(people2, scores, "left").where("score IS NULL").count() == 3
    assert [tuple(r) for r in P.people_with_scores(people, scores).collect()] == \
        [("a", 1, 29, 170, 1, 85)]
    means = {r.height: r.mean_age for r in
             P.mean_age_by_height(people.union(people2)).collect()}
    assert means == {170: 29.0, 165: 30.0}
    assert tuple(P.people_total_row(people).first()) == ("sum", 89, 500)
    age = P.people_profile(people).where("column_name = 'age'").first()
    assert (age["count"], round(age["mean"], 4), round(age["stddev"], 4), age["min"], age["max"]) == \
        (3, 29.6667, 0.5774, 29, 30)
    empty = people.where(F.lit(False))
    assert tuple(P.people_total_row(empty).first()) == ("sum", None, None)
    # mixed-direction sort of the original comparator example
    ranked = P.scores_ranked(spark.createDataFrame(
        [(1, "p", 90, 28), (2, "q", 90, 27), (3, "r", 95, 22)], "id bigint, name string, score int, age int"))
    assert [r.id for r in ranked.orderBy("position").collect()] == [3, 2, 1]


@pytest.mark.parametrize("how", ["inner", "left", "right", "outer"])
def test_join_by_name_in_pieces_equals_a_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(P, "SCORES_PER_PIECE", 2)
    people = spark.createDataFrame([(1, "a", 20, 170), (1, "a", 20, 170), (2, "a", None, 160), (3, "b", 30, 165),
                                    (4, None, 40, 180)], "id bigint, name string, age int, height int")
    scores = spark.createDataFrame([(i, "a", 80 + i % 3) for i in range(5)]
                                   + [(7, "c", 90), (8, None, 95), (9, None, 95)], "id bigint, name string, score int")
    plain = people.join(scores.withColumnRenamed("id", "score_id"), "name", how)
    got = P.people_with_scores(people, scores, how)
    assert sorted(map(str, got.collect())) == sorted(map(str, plain.select(got.columns).collect()))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_pairs_of_a_common_name_are_spread_and_stored_small(spark, scratch_dir, how):
    n_people, n_scores = 1901, 2101
    people = spark.range(0, n_people + 3, 1, 1).selectExpr(
        "id", f"if(id < {n_people}, 'Ann', if(id = {n_people}, null, 'Bo')) AS name",
        "cast(id % 80 AS int) AS age", "170 AS height")
    scores = spark.range(0, n_scores + 1, 1, 1).selectExpr(
        "id * 7 AS id", f"if(id < {n_scores}, 'Ann', null) AS name", "cast(id * 31 % 67 AS int) AS score")
    P.people_with_scores(people, scores, how).write.parquet(f"{scratch_dir}/pairs")
    pairs = spark.read.parquet(f"{scratch_dir}/pairs")
    matched, n_pairs = pairs.where("score_id IS NOT NULL"), n_people * n_scores
    assert matched.count() == matched.select("id", "score_id").distinct().count() == n_pairs
    assert matched.where("score != score_id / 7 * 31 % 67 OR age != id % 80").count() == 0
    assert [r.id for r in pairs.where("score_id IS NULL").orderBy("id").collect()] == \
        ([n_people, n_people + 1, n_people + 2] if how == "left" else [])
    assert sum(f.stat().st_size for f in Path(scratch_dir).rglob("*.parquet") if f.is_file()) < 0.5 * n_pairs
    assert pairs.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 0.7 * n_pairs


def test_explode_separator_cases(spark):
    df = spark.createDataFrame([(1, "a", 1, 1, "a,,b,"), (2, "b", 1, 1, ""), (3, "c", 1, 1, ",,"),
                                (4, "d", 1, 1, None), (5, "e", 1, 1, ",x")], P.PEOPLE_SCHEMA)
    got = [(r.id, r.friend, r.position) for r in P.explode_friends(df).orderBy("id", "position").collect()]
    assert got == [(1, "a", 0), (1, "", 1), (1, "b", 2), (2, "", 0), (5, "", 0), (5, "x", 1)]
