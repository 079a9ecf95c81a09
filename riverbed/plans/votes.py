"""Election night: decode ballots, enrich them with municipalities, check each
vote, tally per region, province and party, and report on the tally.

Ballots arrive on topic ``votes`` as JSON ``{"Codigo": int, "Partido": str}``;
municipalities are a fixed reference table (code, region, province, name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.functions.payload import with_json_fields
from riverbed.operators.aggregates import tally, tally_summary
from riverbed.operators.joins import bounded_broadcast
from riverbed.operators.reshape import expand_counts, route_partition, top_k, unpivot_counts
from riverbed.operators.validate import accept_all, reject_containing, reject_value, validate
from riverbed.sources.envelope import (copies_per_record, read_feed, read_table, records_once,
                                       replay_from, stream_time, text_of)
from riverbed.sources.jdbc import rows_after

BALLOT_FIELDS = "Codigo int, Partido string"
# Municipalities are a fixed reference table of at most about 8,100 rows.
MUNICIPALITIES_MAX_ROWS = 20_000
TALLY_KEYS = ["comunidad", "provincia", "partido"]
# Result columns of the per-municipality results file that are not parties.
RESULT_ID_COLUMNS = ["codigo", "mesas", "censo", "votantes", "validos"]


def ballots_from(feed: DataFrame, with_time: bool = False) -> DataFrame:
    """Decoded ballot records, one row per record (copies dropped).

    Decoding happens before the dedup so that its shuffle carries two small
    columns instead of the raw payload."""
    decoded = with_json_fields(feed, BALLOT_FIELDS,
                               ["topic", "partition", "offset", *(["timestamp"] if with_time else stream_time(feed))],
                               rename={"Codigo": "codigo", "Partido": "partido"})
    return records_once(decoded)


def municipalities_from(munis: DataFrame) -> DataFrame:
    """Municipalities with region, province and name trimmed of spaces."""
    return munis.select(F.col("codigo").cast("int").alias("codigo"),
                        F.trim("comunidad").alias("comunidad"),
                        F.trim("provincia").alias("provincia"),
                        F.trim("municipio").alias("municipio"))


def enriched_from(feed: DataFrame, munis: DataFrame, with_time: bool = False) -> DataFrame:
    """Ballots joined to their municipality; null or unknown codes vanish.

    The fixed municipality table is broadcast after a size check, so ballots
    are never shuffled for the join and a hot municipality costs nothing."""
    dim = bounded_broadcast(municipalities_from(munis), MUNICIPALITIES_MAX_ROWS)
    return ballots_from(feed, with_time).join(dim, "codigo", "inner")


def tally_from(feed: DataFrame, munis: DataFrame, rule: Column | None = None) -> DataFrame:
    """Votes per (comunidad, provincia, partido) after the vote check ``rule``."""
    votes = validate(enriched_from(feed, munis), rule if rule is not None else accept_all())
    return tally(votes, TALLY_KEYS, "votos")


def _ballots(spark, data_dir):
    return read_feed(spark, data_dir, "ballots", "votes")


def _munis(spark, data_dir):
    return read_table(spark, data_dir, "municipalities")


def vote_tally_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live tally, in presentation order (region, province, most votes)."""
    t = tally_from(_ballots(spark, data_dir), _munis(spark, data_dir))
    return t.orderBy(F.col("comunidad").asc_nulls_first(), F.col("provincia").asc_nulls_first(),
                     F.col("votos").desc())


def default_rejected_province(munis: DataFrame, codigo: int = 17350) -> Column:
    """The trimmed province of one municipality, as a scalar subquery."""
    return (municipalities_from(munis).where(F.col("codigo") == codigo)
            .select(F.max("provincia")).scalar())


def vote_recount_without_province(spark: SparkSession, data_dir: str,
                                  province: str | None = None) -> DataFrame:
    """Recount from the first ballot, rejecting every vote of one province.

    The default province is that of municipality 17350. A null province is
    accepted."""
    munis = _munis(spark, data_dir)
    p = F.lit(province) if province is not None else default_rejected_province(munis)
    return tally_from(_ballots(spark, data_dir), munis, reject_value("provincia", p))


def vote_tally_region_rule(spark: SparkSession, data_dir: str, substring: str = "And") -> DataFrame:
    """Tally that rejects every vote from a region whose name contains
    ``substring`` (and votes from an unknown region)."""
    return tally_from(_ballots(spark, data_dir), _munis(spark, data_dir),
                      reject_containing("comunidad", substring))


def vote_summary_by_region(spark: SparkSession, data_dir: str, min_votes: int = 2,
                           pattern: str = "And%") -> DataFrame:
    """Province rows above ``min_votes`` in regions LIKE ``pattern``, summed
    per region and party. The floor applies before the sum."""
    t = tally_from(_ballots(spark, data_dir), _munis(spark, data_dir))
    return tally_summary(t, ["comunidad", "partido"], "votos", min_votes,
                         F.coalesce(F.col("comunidad").like(pattern), F.lit(False)))


def vote_top_totals(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` largest tally rows with their rank, in a total order."""
    t = tally_from(_ballots(spark, data_dir), _munis(spark, data_dir))
    order = [F.col("votos").desc(), F.col("comunidad").asc_nulls_first(),
             F.col("provincia").asc_nulls_first(), F.col("partido").asc_nulls_first()]
    return top_k(t, order, k).select("rank", *TALLY_KEYS, "votos")


def enriched_vote_records_from(feed: DataFrame, munis: DataFrame) -> DataFrame:
    """Each matched ballot as an enriched vote with upper-case field names."""
    e = enriched_from(feed, munis)
    return e.select("partition", "offset",
                    F.col("codigo").alias("CODIGO"), F.col("comunidad").alias("COMUNIDAD"),
                    F.col("provincia").alias("PROVINCIA"), F.col("municipio").alias("MUNICIPIO"),
                    F.col("partido").alias("PARTIDO"))


def vote_enrich_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched votes, ready to publish as JSON keyed by ``CODIGO``
    (see :func:`enriched_vote_topic_records`)."""
    return enriched_vote_records_from(_ballots(spark, data_dir), _munis(spark, data_dir))


def enriched_vote_topic_records(enriched: DataFrame) -> DataFrame:
    """Topic records of enriched votes: key ``CODIGO``, JSON value."""
    value = F.to_json(F.struct("CODIGO", "COMUNIDAD", "PROVINCIA", "MUNICIPIO", "PARTIDO"))
    return enriched.select(F.col("CODIGO").cast("string").alias("key"), value.alias("value"))


def ballot_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per ballot record with the number of copies delivered."""
    feed = _ballots(spark, data_dir)
    once = copies_per_record(feed, carry=["key", "value", "timestamp"])
    return once.select("partition", "offset", "key", "value",
                       F.col("timestamp").alias("event_time"), "copies")


def ballot_distinct_keys_approx(spark: SparkSession, data_dir: str,
                                relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct ballot keys per region (a HyperLogLog++ sketch).

    Copies share their key, so no dedup shuffle is needed; the sketch is
    merged partially, which keeps a hot region cheap."""
    feed = _ballots(spark, data_dir).where(F.col("key").isNotNull())
    ballots = with_json_fields(feed, "Codigo int", ["key"], rename={"Codigo": "codigo"})
    dim = bounded_broadcast(municipalities_from(_munis(spark, data_dir)), MUNICIPALITIES_MAX_ROWS)
    joined = ballots.join(dim, "codigo", "inner")
    return joined.groupBy("comunidad").agg(
        F.approx_count_distinct("key", relative_error).cast("bigint").alias("keys"))


def vote_partition_route(spark: SparkSession, data_dir: str, n: int = 12) -> DataFrame:
    """Output partition of each ballot from its key's first hex digit."""
    feed = records_once(_ballots(spark, data_dir).select("topic", "partition", "offset", "key"))
    return feed.select("partition", "offset", route_partition(text_of("key"), n).alias("route"))


def topic_offset_replay(spark: SparkSession, data_dir: str, start="earliest") -> DataFrame:
    """Ballot records as a reader starting at ``start`` sees them."""
    feed = replay_from(_ballots(spark, data_dir), start)
    once = records_once(feed)
    return once.select("partition", "offset", text_of("key").alias("key"),
                       text_of("value").alias("value"), F.col("timestamp").alias("event_time"))


def results_unpivot_from(wide: DataFrame) -> DataFrame:
    """(codigo, partido, votos) rows of a wide results table, votes > 0."""
    parties = [c for c in wide.columns if c not in RESULT_ID_COLUMNS]
    long = unpivot_counts(wide.select("codigo", *parties), ["codigo"], "partido", "votos", parties)
    return long.select(F.col("codigo").try_cast("int").alias("codigo"), "partido",
                       F.col("votos").cast("bigint"))


def results_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-municipality results file as code, party and votes rows."""
    return results_unpivot_from(read_table(spark, data_dir, "wide_results"))


def ballot_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """One single-vote row per vote of the results (seq 1..votes)."""
    return expand_counts(results_unpivot(spark, data_dir), "votos", "seq").select(
        "codigo", "partido", "seq")


def single_vote_records(votes: DataFrame) -> DataFrame:
    """Single votes as topic records: a fresh unique key and a JSON value."""
    value = F.to_json(F.struct(F.col("codigo").alias("Codigo"), F.col("partido").alias("Partido")))
    return votes.select(F.uuid().alias("key"), value.alias("value"))


def municipality_incremental_sync(spark: SparkSession, data_dir: str, after=None) -> DataFrame:
    """Municipality rows with a code above ``after`` (everything when None),
    unchanged. The filter reaches the table scan."""
    return rows_after(_munis(spark, data_dir), "codigo", after).select(
        "codigo", "comunidad", "provincia", "municipio")


MUNICIPALITY_CSV_SCHEMA = "codigo int, comunidad string, provincia string, municipio string"


def municipality_csv(spark: SparkSession, path: str) -> DataFrame:
    """The municipality list from a ``;``-separated ISO-8859-1 file with a
    header, typed by an explicit schema, names trimmed; empty fields are null."""
    from riverbed.sources.files import csv_scan
    return csv_scan(spark, path, MUNICIPALITY_CSV_SCHEMA, sep=";", header=True,
                    encoding="ISO-8859-1", trim_columns=["comunidad", "provincia", "municipio"])


# DuckDB statements of the expected results, over the tables as views.
# A ballot is decoded as: valid UTF-8, valid JSON, Codigo an integer token,
# Partido read as text; copies of a record are equal in every column.
_BALLOTS_SQL = """
    SELECT DISTINCT "partition", "offset", key, try(decode(value)) AS t, "timestamp"
    FROM ballots WHERE topic = 'votes'"""
_VOTES_SQL = f"""
    SELECT "partition", "offset",
           CASE WHEN json_valid(t) AND json_type(t, '$.Codigo') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract(t, '$.Codigo') AS INTEGER) END AS codigo,
           CASE WHEN json_valid(t) THEN json_extract_string(t, '$.Partido') END AS partido
    FROM ({_BALLOTS_SQL})"""
_MUNIS_SQL = """
    SELECT codigo, trim(comunidad) AS comunidad, trim(provincia) AS provincia,
           trim(municipio) AS municipio FROM municipalities"""
_ENRICHED_SQL = f"SELECT * FROM ({_VOTES_SQL}) v JOIN ({_MUNIS_SQL}) m USING (codigo)"

VOTE_TALLY_SQL = f"""
SELECT comunidad, provincia, partido, CAST(count(*) AS BIGINT) AS votos
FROM ({_ENRICHED_SQL}) GROUP BY comunidad, provincia, partido"""

VOTE_RECOUNT_WITHOUT_PROVINCE_SQL = f"""
SELECT comunidad, provincia, partido, CAST(count(*) AS BIGINT) AS votos
FROM ({_ENRICHED_SQL}) e
WHERE NOT coalesce(provincia = (SELECT max(trim(provincia)) FROM municipalities
                                WHERE codigo = 17350), false)
GROUP BY comunidad, provincia, partido"""

VOTE_TALLY_REGION_RULE_SQL = f"""
SELECT comunidad, provincia, partido, CAST(count(*) AS BIGINT) AS votos
FROM ({_ENRICHED_SQL}) e
WHERE comunidad IS NOT NULL AND NOT contains(comunidad, 'And')
GROUP BY comunidad, provincia, partido"""

VOTE_SUMMARY_BY_REGION_SQL = f"""
SELECT comunidad, partido, CAST(sum(votos) AS BIGINT) AS votos
FROM ({VOTE_TALLY_SQL}) t
WHERE votos > 2 AND comunidad LIKE 'And%'
GROUP BY comunidad, partido"""

VOTE_TOP_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY votos DESC, comunidad ASC NULLS FIRST,
       provincia ASC NULLS FIRST, partido ASC NULLS FIRST) AS INTEGER) AS rank,
       comunidad, provincia, partido, votos
FROM ({VOTE_TALLY_SQL}) t
ORDER BY rank LIMIT 100"""

VOTE_ENRICH_STREAM_SQL = f"""
SELECT "partition", "offset", codigo AS "CODIGO", comunidad AS "COMUNIDAD",
       provincia AS "PROVINCIA", municipio AS "MUNICIPIO", partido AS "PARTIDO"
FROM ({_ENRICHED_SQL}) e"""

BALLOT_DEDUP_SQL = """
SELECT "partition", "offset", any_value(key) AS key, any_value(value) AS value,
       any_value("timestamp") AS event_time, CAST(count(*) AS BIGINT) AS copies
FROM ballots GROUP BY topic, "partition", "offset" """

VOTE_PARTITION_ROUTE_SQL = f"""
SELECT "partition", "offset",
       CAST(CASE WHEN regexp_matches(lower(left(try(decode(key)), 1)), '^[0-9a-f]$')
                 THEN (strpos('0123456789abcdef', lower(left(try(decode(key)), 1))) - 1) % 12
                 ELSE 0 END AS INTEGER) AS route
FROM ({_BALLOTS_SQL})"""

RESULTS_UNPIVOT_SQL = """
SELECT CAST(codigo AS INTEGER) AS codigo, partido, CAST(trim(cell) AS BIGINT) AS votos
FROM (UNPIVOT (SELECT * EXCLUDE (mesas, censo, votantes, validos) FROM wide_results)
      ON COLUMNS(* EXCLUDE codigo) INTO NAME partido VALUE cell)
WHERE regexp_full_match(trim(cell), '[+-]?[0-9]+') AND CAST(trim(cell) AS BIGINT) > 0"""

MUNICIPALITY_INCREMENTAL_SYNC_SQL = """
SELECT codigo, comunidad, provincia, municipio FROM municipalities"""
