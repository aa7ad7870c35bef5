"""Relational work on person and score tables: filters, projections, list explosion, joins,
grouping, profiles, de-duplication, sorting, limits, random splits and samples, set operations,
SQL over a registered view and a CSV round trip.

Tables: people(id, name, age, height, friends) where friends is a comma-separated list, and
scores(id, name, score, age).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions import split_items
from logweave.operators.ranking import global_rank, top_k_per_group
from logweave.operators.sampling import sample, with_split_part
from logweave.operators.summaries import profile, total_row
from logweave.session import job_dir
from logweave.sources.files import read_csv, read_table, write_csv

PEOPLE_SCHEMA = "id bigint, name string, age int, height int, friends string"


def adult_tall_people(people: DataFrame, min_age: int = 20, min_height: int = 170) -> DataFrame:
    """Rows with age and height at least the given values; nulls never pass."""
    return people.where((F.col("age") >= min_age) & (F.col("height") >= min_height))


def people_reshape(people: DataFrame) -> DataFrame:
    """Rename, compute, add a constant and drop columns in one projection."""
    return people.select(F.col("id").alias("person_id"), F.col("name").alias("person_name"),
                         (F.col("age") + 1).alias("age_next"), (F.col("age") + 2).alias("age_plus_two"),
                         F.lit(1).alias("one"))


def explode_friends(people: DataFrame) -> DataFrame:
    """One row per item of the comma-separated friends list, with its 0-based position."""
    items = split_items(F.col("friends"), ",")
    return (people.where(F.col("friends").isNotNull())
            .select("id", "name", "age", F.posexplode(items).alias("position", "friend"))
            .select("id", "name", "age", "friend", F.col("position").cast("int")))


# Of a name that many rows share, at most so many scores are joined at a time. A multiple of 8, as columnar files
# pack values by eights and store repeats of whole packs best.
SCORES_PER_PIECE = 512


def _score_pieces(scores: DataFrame) -> DataFrame:
    """Scores with the number of their piece, a run of scores in the order of names."""
    named = scores.select("name", F.col("id").alias("score_id"), "score")
    ranked = global_rank(named, [F.col("name"), F.col("score"), F.col("score_id")], "rank")
    return ranked.select("name", F.floor((F.col("rank") - 1) / SCORES_PER_PIECE).alias("piece"), "score_id", "score")


def people_with_scores(people: DataFrame, scores: DataFrame, how: str = "inner") -> DataFrame:
    """Join on exact name text (null names never match); name appears once.

    A common name has the product of its people and scores as pairs. They are spread over the tasks by pieces of the
    scores, and the merge join puts each person's pairs with a piece in a row: the same few scores then come
    again and again, which columnar files store in a fraction of the space.
    """
    pieces = _score_pieces(scores)
    tasks = int(people.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = (people.select("name", "id", "age", "height")
              .join(pieces.select("name", "piece").distinct(), "name", "left"))
    joined = (wanted.repartition(tasks, "name", "piece")
              .join(pieces.repartition(tasks, "name", "piece").hint("merge"), ["name", "piece"], how))
    return joined.select("name", "id", "age", "height", "score_id", "score")


def mean_age_by_height(people: DataFrame) -> DataFrame:
    """Mean of the non-null ages per height (null height is its own group)."""
    return people.groupBy("height").agg(F.avg("age").alias("mean_age"))


def people_profile(people: DataFrame) -> DataFrame:
    return profile(people, ["age", "height"])


def people_total_row(people: DataFrame) -> DataFrame:
    return total_row(people, "sum", ["age", "height"], ["age_sum", "height_sum"])


def dedupe_by(df: DataFrame, keys: list[str], order: list[Column] | None = None) -> DataFrame:
    """One whole input row per key value; null keys form one group. The row is the first in ``order``, or any
    row without one."""
    if order is None:
        return df.dropDuplicates(keys)
    return top_k_per_group(df, keys, order, 1, "_rank").drop("_rank")


def scores_ranked(scores: DataFrame) -> DataFrame:
    """Scores by score descending, then age ascending (nulls last), then id, numbered from 1."""
    order = [F.desc("score"), F.asc_nulls_last("age"), F.asc("id")]
    ranked = global_rank(scores, order, "position")
    return ranked.select("position", "id", "name", "score", "age")


def people_by_age(people: DataFrame) -> DataFrame:
    """People by age descending, height ascending, id ascending (nulls last), numbered from 1."""
    order = [F.desc_nulls_last("age"), F.asc_nulls_last("height"), F.asc("id")]
    ranked = global_rank(people, order, "position")
    return ranked.select("position", "id", "name", "age", "height")


OLDEST_PEOPLE_QUERY = """
SELECT id, name, age FROM {view} WHERE age >= {min_age} ORDER BY age DESC, id ASC LIMIT {n}
"""


def oldest_people(people: DataFrame, n: int = 2, min_age: int = 20, view: str = "people") -> DataFrame:
    """SQL text over the table registered as a temporary view."""
    people.createOrReplaceTempView(view)
    return people.sparkSession.sql(OLDEST_PEOPLE_QUERY.format(view=view, min_age=int(min_age), n=int(n)))


def split_people(people: DataFrame, seed: int = 7, weights=(0.3, 0.7)) -> DataFrame:
    """Every row once, with ``part`` 0 (about 30%) or 1 (about 70%), repeatable for the seed."""
    return with_split_part(people, list(weights), seed, "part")


def sample_people(people: DataFrame, fraction: float = 0.5, seed: int = 7) -> DataFrame:
    return sample(people, fraction, seed)


def names_ages(people: DataFrame, scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    return people.select("name", "age"), scores.select("name", "age")


def people_csv_roundtrip(people: DataFrame, path: str) -> DataFrame:
    """Writes headerless CSV and reads it back with the declared schema."""
    write_csv(people.select("id", "name", "age", "height", "friends"), path)
    return read_csv(people.sparkSession, path, PEOPLE_SCHEMA, escaped=True)


def _people(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "people")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scores")


def run_adult_tall_people(spark: SparkSession, folder: str) -> DataFrame:
    return adult_tall_people(_people(spark, folder))


def run_people_reshape(spark: SparkSession, folder: str) -> DataFrame:
    return people_reshape(_people(spark, folder))


def run_explode_friends(spark: SparkSession, folder: str) -> DataFrame:
    return explode_friends(_people(spark, folder))


def run_people_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    return people_with_scores(_people(spark, folder), _scores(spark, folder))


def run_people_left_scores(spark: SparkSession, folder: str) -> DataFrame:
    return people_with_scores(_people(spark, folder), _scores(spark, folder), "left")


def run_mean_age_by_height(spark: SparkSession, folder: str) -> DataFrame:
    return mean_age_by_height(_people(spark, folder))


def run_people_profile(spark: SparkSession, folder: str) -> DataFrame:
    return people_profile(_people(spark, folder))


def run_people_total_row(spark: SparkSession, folder: str) -> DataFrame:
    return people_total_row(_people(spark, folder))


def run_distinct_people(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder).distinct()


def run_people_dedupe_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_by(_people(spark, folder), ["age"])


def run_scores_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return scores_ranked(_scores(spark, folder))


def run_oldest_people(spark: SparkSession, folder: str) -> DataFrame:
    return oldest_people(_people(spark, folder))


def run_people_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return people_by_age(_people(spark, folder))


def run_any_ten_people(spark: SparkSession, folder: str) -> DataFrame:
    return _people(spark, folder).limit(10)


def run_split_people(spark: SparkSession, folder: str) -> DataFrame:
    return split_people(_people(spark, folder))


def run_sample_people(spark: SparkSession, folder: str) -> DataFrame:
    return sample_people(_people(spark, folder))


def run_union_names_ages(spark: SparkSession, folder: str) -> DataFrame:
    a, b = names_ages(_people(spark, folder), _scores(spark, folder))
    return a.union(b)


def run_common_names_ages(spark: SparkSession, folder: str) -> DataFrame:
    a, b = names_ages(_people(spark, folder), _scores(spark, folder))
    return a.intersect(b)


def run_people_not_in_scores(spark: SparkSession, folder: str) -> DataFrame:
    a, b = names_ages(_people(spark, folder), _scores(spark, folder))
    return a.subtract(b)


def run_people_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return people_csv_roundtrip(_people(spark, folder), job_dir(spark, "people_csv", folder))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over people and scores.

ADULT_TALL_PEOPLE_SQL = "SELECT * FROM people WHERE age >= 20 AND height >= 170"

PEOPLE_RESHAPE_SQL = """
SELECT id AS person_id, name AS person_name, age + 1 AS age_next, age + 2 AS age_plus_two, 1 AS one
FROM people
"""

EXPLODE_FRIENDS_SQL = """
SELECT id, name, age, unnest(items) AS friend, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
FROM (SELECT *, CASE WHEN friends = '' THEN ['']
                     WHEN rtrim(friends, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(friends, ','), ',') END AS items
      FROM people WHERE friends IS NOT NULL)
"""

PEOPLE_WITH_SCORES_SQL = """
SELECT p.name, p.id, p.age, p.height, s.id AS score_id, s.score
FROM people p JOIN scores s ON p.name = s.name
"""

PEOPLE_LEFT_SCORES_SQL = """
SELECT p.name, p.id, p.age, p.height, s.id AS score_id, s.score
FROM people p LEFT JOIN scores s ON p.name = s.name
"""

MEAN_AGE_BY_HEIGHT_SQL = "SELECT height, avg(age) AS mean_age FROM people GROUP BY height"

PEOPLE_PROFILE_SQL = """
SELECT 'age' AS column_name, count(age) AS count, avg(age) AS mean,
       CASE WHEN count(age) >= 2 THEN stddev_samp(age) END AS stddev, min(age) AS min, max(age) AS max
FROM people
UNION ALL
SELECT 'height', count(height), avg(height), CASE WHEN count(height) >= 2 THEN stddev_samp(height) END,
       min(height), max(height)
FROM people
"""

PEOPLE_TOTAL_ROW_SQL = """
SELECT 'sum' AS label, CAST(sum(age) AS BIGINT) AS age_sum, CAST(sum(height) AS BIGINT) AS height_sum
FROM people
"""

DISTINCT_PEOPLE_SQL = "SELECT DISTINCT * FROM people"

SCORES_RANKED_SQL = """
SELECT row_number() OVER (ORDER BY score DESC, age ASC NULLS LAST, id) AS position, id, name, score, age
FROM scores
"""

OLDEST_PEOPLE_SQL = "SELECT id, name, age FROM people WHERE age >= 20 ORDER BY age DESC, id LIMIT 2"

PEOPLE_BY_AGE_SQL = """
SELECT row_number() OVER (ORDER BY age DESC NULLS LAST, height ASC NULLS LAST, id) AS position,
       id, name, age, height
FROM people
"""

UNION_NAMES_AGES_SQL = "SELECT name, age FROM people UNION ALL SELECT name, age FROM scores"

COMMON_NAMES_AGES_SQL = "SELECT name, age FROM people INTERSECT SELECT name, age FROM scores"

PEOPLE_NOT_IN_SCORES_SQL = "SELECT name, age FROM people EXCEPT SELECT name, age FROM scores"

PEOPLE_CSV_ROUNDTRIP_SQL = "SELECT id, name, age, height, friends FROM people"
