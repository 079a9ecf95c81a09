"""Checks on the election: which ballots the tally leaves out, how the ballots
received compare with the official results file, what readers of the live
tally saw at each moment, and the seats that the votes come to.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.functions.payload import decode_json, parse_once
from riverbed.functions.time import truncate_seconds
from riverbed.operators.joins import bounded_broadcast
from riverbed.operators.reshape import parse_count
from riverbed.plans.votes import (_BALLOTS_SQL, _ENRICHED_SQL, _MUNIS_SQL, _VOTES_SQL, BALLOT_FIELDS,
                                  MUNICIPALITIES_MAX_ROWS, RESULT_ID_COLUMNS, RESULTS_UNPIVOT_SQL, TALLY_KEYS,
                                  ballots_from, enriched_from, municipalities_from, results_unpivot)
from riverbed.session import work_path
from riverbed.sources.envelope import read_feed, read_table, records_once


def uncounted_from(feed: DataFrame, munis: DataFrame) -> DataFrame:
    """Ballot records without a vote in the tally, unchanged, with the reason.

    Only the records left out are shuffled to drop their copies."""
    known = bounded_broadcast(municipalities_from(munis).select("codigo", F.lit(True).alias("known")),
                              MUNICIPALITIES_MAX_ROWS)
    ballots = feed.select("topic", "partition", "offset", "key", "value", F.col("timestamp").alias("event_time"),
                          parse_once(decode_json("value", BALLOT_FIELDS)).alias("ballot"))
    reason = (F.when(F.col("ballot").isNull(), "malformed")
               .when(F.col("codigo").isNull(), "no_code")
               .when(F.col("known").isNull(), "unknown_municipality"))
    left_out = (ballots.withColumn("codigo", F.col("ballot.Codigo")).join(known, "codigo", "left")
                .withColumn("reason", reason).where(F.col("reason").isNotNull()).drop("codigo", "ballot", "known"))
    return records_once(left_out, event_time="event_time").drop("topic")


def vote_uncounted_ballots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ballot record that the tally leaves out, so that no vote vanishes unseen."""
    return uncounted_from(read_feed(spark, data_dir, "ballots", "votes"), read_table(spark, data_dir, "municipalities"))


def party_column(party: str | None) -> str | None:
    """The results file's column name of a party: ``UNIÓN RURAL`` is ``union_rural``."""
    if party is None:
        return None
    plain = unicodedata.normalize("NFKD", party).encode("ascii", "ignore").decode().lower()
    return re.sub("[^a-z0-9]+", "_", plain).strip("_") or None


def party_columns(party: str) -> Column:
    """:func:`party_column` of a whole column; meant for counted names, not for every ballot."""
    return F.pandas_udf(lambda names: names.map(party_column, na_action="ignore").astype(object), "string")(party)


def vote_results_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ballots received against official votes, per municipality and party.

    Party names are matched after counting, on one row per spelling and
    municipality."""
    received = (ballots_from(read_feed(spark, data_dir, "ballots", "votes")).where(F.col("codigo").isNotNull())
                .groupBy("codigo", "partido").agg(F.count("*").alias("ballots"))
                .select("codigo", party_columns("partido").alias("partido"), "ballots",
                        F.lit(None).cast("bigint").alias("official_votes")))
    wide = read_table(spark, data_dir, "wide_results")
    parties = [c for c in wide.columns if c not in RESULT_ID_COLUMNS]
    official = (wide.unpivot("codigo", parties, "partido", "cell")
                .select(F.col("codigo").try_cast("int").alias("codigo"), "partido", F.lit(0).cast("bigint").alias("ballots"),
                        parse_count("cell").alias("official_votes"))
                .where(F.col("codigo").isNotNull()))
    both = (received.unionByName(official).groupBy("codigo", "partido")
            .agg(F.sum("ballots").alias("ballots"), F.sum("official_votes").alias("official_votes")))
    return (both.where((F.col("ballots") > 0) | (F.col("official_votes") > 0))
            .withColumn("difference", F.col("ballots") - F.col("official_votes")))


def results_with_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Official votes per municipality and party, with region, province and name."""
    munis = bounded_broadcast(municipalities_from(read_table(spark, data_dir, "municipalities")), MUNICIPALITIES_MAX_ROWS)
    return results_unpivot(spark, data_dir).join(munis, "codigo").select(
        "codigo", "comunidad", "provincia", "municipio", "partido", "votos")


def vote_tally_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the live tally showed after each one-second trigger.

    One row per second and group that gained ballots. Ballots are counted per
    second first, so the running total passes over seconds, not ballots."""
    votes = enriched_from(read_feed(spark, data_dir, "ballots", "votes"), read_table(spark, data_dir, "municipalities"),
                          with_time=True)
    gained = votes.groupBy(truncate_seconds("timestamp", 1).alias("batch_start"), *TALLY_KEYS).agg(F.count("*").alias("new_votos"))
    so_far = Window.partitionBy(*TALLY_KEYS).orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return gained.withColumn("votos", F.sum("new_votos").over(so_far))


def highest_averages(totals: DataFrame, name: str, total: str, seats: Column, within: list[str]) -> DataFrame:
    """``within``, ``name`` and ``seats``: who wins the seats of each group ``within`` by the D'Hondt rule.

    The ``seats`` go to the greatest quotients of a total by 1, 2, 3 and so on; equal
    quotients go to the greater total, then to the first name. Names without a
    seat are not returned. The quotients number seats times names, however many votes there are."""
    quotients = (totals.withColumn("_free", seats).where((F.col(total) > 0) & (F.col("_free") > 0))
                 .withColumn("_divisor", F.explode(F.sequence(F.lit(1), F.col("_free").cast("int")))))
    # Eleven decimal places tell any two quotients apart.
    quotient = F.col(total).cast("decimal(18,0)") / F.col("_divisor").cast("decimal(10,0)")
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(quotient.desc(), F.desc(total), name))
    return (quotients.withColumn("_rank", rank).where(F.col("_rank") <= F.col("_free"))
            .groupBy(*within, name).agg(F.count("*").alias("seats")))


def election_seats(spark: SparkSession, data_dir: str, seats: int = 350) -> DataFrame:
    """The seats each party wins in each province: provinces share the ``seats`` by census, parties by votes."""
    munis = municipalities_from(read_table(spark, data_dir, "municipalities"))
    counted = (enriched_from(read_feed(spark, data_dir, "ballots", "votes"), read_table(spark, data_dir, "municipalities"))
               .groupBy("provincia", "partido").agg(F.count("*").alias("n")))
    # Stored, as it is small and used twice: ballots are read once, and names are matched after counting.
    path = work_path(spark, "party-votes")
    counted.groupBy("provincia", party_columns("partido").alias("partido")).agg(F.sum("n").alias("votos")).write.parquet(path)
    votes = spark.read.parquet(path).where("provincia is not null and partido is not null")
    people = (read_table(spark, data_dir, "wide_results")
              .select(F.col("codigo").try_cast("int").alias("codigo"), F.greatest(parse_count("censo"), F.lit(0)).alias("people")))
    census = people.join(munis, "codigo").groupBy("provincia").agg(F.sum("people").alias("census"))
    voting = census.join(votes.select("provincia").distinct(), "provincia").withColumn("country", F.lit(1))
    shares = highest_averages(voting, "provincia", "census", F.lit(seats), ["country"]).select("provincia", F.col("seats").alias("share"))
    won = highest_averages(votes.join(shares, "provincia"), "partido", "votos", F.col("share"), ["provincia"])
    return votes.join(won, ["provincia", "partido"], "left").select(
        "provincia", "partido", "votos", F.coalesce("seats", F.lit(0)).cast("bigint").alias("seats"))


# DuckDB statements of the expected results, over the tables as views.
VOTE_UNCOUNTED_BALLOTS_SQL = f"""
SELECT b."partition", b."offset", b.key, b.value, b."timestamp" AS event_time,
       CASE WHEN coalesce(CASE WHEN json_valid(b.t) THEN json_type(b.t) END, '') <> 'OBJECT' THEN 'malformed'
            WHEN v.codigo IS NULL THEN 'no_code' ELSE 'unknown_municipality' END AS reason
FROM (SELECT DISTINCT "partition", "offset", key, value, "timestamp", try(decode(value)) AS t
      FROM ballots WHERE topic = 'votes') b
JOIN ({_VOTES_SQL}) v USING ("partition", "offset")
WHERE v.codigo IS NULL OR v.codigo NOT IN (SELECT codigo FROM municipalities)"""

VOTE_RESULTS_RECONCILIATION_SQL = f"""
WITH received AS (
  SELECT codigo, nullif(trim(regexp_replace(lower(regexp_replace(strip_accents(partido), '[^\\x00-\\x7F]', '', 'g')),
                                            '[^a-z0-9]+', '_', 'g'), '_'), '') AS partido, count(*) AS n
  FROM ({_VOTES_SQL}) WHERE codigo IS NOT NULL GROUP BY 1, 2
), official AS (
  SELECT CAST(codigo AS INTEGER) AS codigo, partido,
         CASE WHEN regexp_full_match(trim(cell), '[+-]?[0-9]+') THEN CAST(trim(cell) AS BIGINT) END AS votes
  FROM (UNPIVOT (SELECT * EXCLUDE (mesas, censo, votantes, validos) FROM wide_results)
        ON COLUMNS(* EXCLUDE codigo) INTO NAME partido VALUE cell)
)
SELECT coalesce(r.codigo, o.codigo) AS codigo, coalesce(r.partido, o.partido) AS partido,
       CAST(coalesce(n, 0) AS BIGINT) AS ballots, votes AS official_votes, CAST(coalesce(n, 0) - votes AS BIGINT) AS difference
FROM received r FULL JOIN official o ON r.codigo = o.codigo AND r.partido = o.partido
WHERE n > 0 OR votes > 0"""

RESULTS_WITH_MUNICIPALITIES_SQL = f"""
SELECT codigo, comunidad, provincia, municipio, partido, votos
FROM ({RESULTS_UNPIVOT_SQL}) JOIN ({_MUNIS_SQL}) USING (codigo)"""

VOTE_TALLY_BY_BATCH_SQL = f"""
SELECT batch_start, comunidad, provincia, partido, CAST(n AS BIGINT) AS new_votos,
       CAST(sum(n) OVER (PARTITION BY comunidad, provincia, partido ORDER BY batch_start) AS BIGINT) AS votos
FROM (SELECT date_trunc('second', "timestamp") AS batch_start, comunidad, provincia, partido, count(*) AS n
      FROM ({_ENRICHED_SQL}) JOIN (SELECT "partition", "offset", "timestamp" FROM ({_BALLOTS_SQL})) USING ("partition", "offset")
      GROUP BY ALL)"""


ELECTION_SEATS_SQL = f"""
WITH votes AS (
  SELECT * FROM (
    SELECT provincia, nullif(trim(regexp_replace(lower(regexp_replace(strip_accents(partido), '[^\\x00-\\x7F]', '', 'g')),
                                                 '[^a-z0-9]+', '_', 'g'), '_'), '') AS partido, CAST(count(*) AS BIGINT) AS votos
    FROM ({_ENRICHED_SQL}) GROUP BY 1, 2)
  WHERE provincia IS NOT NULL AND partido IS NOT NULL
), census AS (
  SELECT provincia, sum(CASE WHEN regexp_full_match(trim(censo), '[+-]?[0-9]+') THEN greatest(CAST(trim(censo) AS BIGINT), 0) ELSE 0 END) AS people
  FROM (SELECT CAST(codigo AS INTEGER) AS codigo, censo FROM wide_results) JOIN ({_MUNIS_SQL}) USING (codigo)
  WHERE provincia IN (SELECT provincia FROM votes) GROUP BY provincia
), shares AS (
  SELECT provincia, count(*) AS share
  FROM (SELECT provincia FROM census, range(1, 351) r(k) WHERE people > 0 ORDER BY people / k DESC, people DESC, provincia LIMIT 350)
  GROUP BY provincia
), won AS (
  SELECT provincia, partido, count(*) AS seats
  FROM (SELECT provincia, partido FROM votes JOIN shares USING (provincia), range(1, 351) r(k)
        QUALIFY row_number() OVER (PARTITION BY provincia ORDER BY votos / k DESC, votos DESC, partido) <= share)
  GROUP BY provincia, partido
)
SELECT provincia, partido, votos, CAST(coalesce(seats, 0) AS BIGINT) AS seats FROM votes LEFT JOIN won USING (provincia, partido)"""
