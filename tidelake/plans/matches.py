"""Jobs over the match results loaded from CSV, where every column is text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelake.sources.files import table


def group_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each tournament's group tables: matches, goals, points (3 for a win, 1 for a draw) and rank per team.

    Matches without a year, a team or readable goals don't count, and repeated rows count once. Teams equal
    in points, goal difference and goals share a rank.
    """
    readable = F.col("home_goals").rlike(r"\A[0-9]+\z") & F.col("away_goals").rlike(r"\A[0-9]+\z")
    named = F.col("year").isNotNull() & F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
    matches = table(spark, tables_dir, "match_results").filter(F.col("stage").startswith("Group ") & named & readable).distinct()

    def side(team: str, scored: str, conceded: str) -> F.Column:
        return F.struct(F.col(team).alias("team"), F.col(scored).try_cast("bigint").alias("scored"),
                        F.col(conceded).try_cast("bigint").alias("conceded"))

    sides = F.array(side("home_team", "home_goals", "away_goals"), side("away_team", "away_goals", "home_goals"))
    played = matches.select("year", "stage", F.explode(sides).alias("side")).select("year", "stage", "side.*")
    won, drawn = F.count_if(F.col("scored") > F.col("conceded")), F.count_if(F.col("scored") == F.col("conceded"))
    totals = played.groupBy("year", "stage", "team").agg(
        F.count(F.lit(1)).alias("played"), won.alias("won"), drawn.alias("drawn"),
        F.count_if(F.col("scored") < F.col("conceded")).alias("lost"),
        F.sum("scored").alias("goals_for"), F.sum("conceded").alias("goals_against"), (won * 3 + drawn).alias("points"),
    )
    best_first = [F.desc("points"), (F.col("goals_for") - F.col("goals_against")).desc(), F.desc("goals_for")]
    return totals.withColumn("rank", F.rank().over(Window.partitionBy("year", "stage").orderBy(*best_first)))


# Reference SQL (DuckDB) over the match results.
GROUP_STANDINGS_SQL = """
WITH m AS (SELECT DISTINCT * FROM match_results
           WHERE starts_with(stage, 'Group ') AND year IS NOT NULL AND home_team IS NOT NULL AND away_team IS NOT NULL
             AND regexp_full_match(home_goals, '[0-9]+') AND regexp_full_match(away_goals, '[0-9]+')),
s AS (SELECT year, stage, home_team AS team, TRY_CAST(home_goals AS BIGINT) AS f, TRY_CAST(away_goals AS BIGINT) AS a FROM m
      UNION ALL SELECT year, stage, away_team, TRY_CAST(away_goals AS BIGINT), TRY_CAST(home_goals AS BIGINT) FROM m),
t AS (SELECT year, stage, team, count(*) AS played, count(*) FILTER (WHERE f > a) AS won, count(*) FILTER (WHERE f = a) AS drawn,
             count(*) FILTER (WHERE f < a) AS lost, sum(f) AS goals_for, sum(a) AS goals_against,
             3 * count(*) FILTER (WHERE f > a) + count(*) FILTER (WHERE f = a) AS points
      FROM s GROUP BY ALL)
SELECT *, rank() OVER (PARTITION BY year, stage ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC) AS rank FROM t
"""
