"""Audits of what the source databases send: fields nobody reads, and changes that never came."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions import decode as D
from perkflow.operators import changes as C
from perkflow.operators.chunks import SINGLE, SeqChunks, running_latest
from perkflow.plans.billing import first_deliveries
from perkflow.plans.engine import EngineOptions, Inputs
from perkflow.plans.feeds import DECODE_PAYMENT_CHANGES_SQL

READ_FEEDS = (*S.PAYMENT_FEEDS, S.USER_FEED, S.CAMPAIGN_FEED)
JSON_OBJECT = "map<string,string>"


def ignored_fields(raw: DataFrame, shape: D.Obj) -> DataFrame:
    """Fields that ``shape`` doesn't know in the objects of one level and the next: ``feed, seq, place, field, filled``.

    ``place`` is ``top`` or the name of the known object that holds the field.
    Messages that cannot be decoded are left out.  A field that occurs twice in
    an object counts once.
    """
    good = D.decode_frame(raw, shape).where(F.col("outcome") == D.DECODED).select("feed", "seq", "value")
    parsed = D.materialize(good, F.from_json("value", JSON_OBJECT, D.JSON_OPTIONS), "_top")
    places = [("top", F.col("_top"), [n for n, _ in shape.fields])]
    places += [(n, F.from_json(F.col("_top")[n], JSON_OBJECT, D.JSON_OPTIONS), [f for f, _ in sub.fields])
               for n, sub in shape.fields if isinstance(sub, D.Obj)]

    def strange(place: str, fields, known: list[str]):
        entries = F.coalesce(F.map_entries(fields), F.array().cast("array<struct<key:string,value:string>>"))
        return F.transform(F.filter(entries, lambda e: ~e["key"].isin(known)),
                           lambda e: F.struct(F.lit(place).alias("place"), e["key"].alias("field"), e["value"].isNotNull().alias("filled")))

    return parsed.select("feed", "seq", F.inline(F.concat(*[strange(*p) for p in places])))


def unknown_fields(spark: SparkSession, base: str) -> DataFrame:
    """JSON fields that the fixed schemas ignore, to notice new or renamed source columns before their data is missed.

    One row per feed, place (``top``, ``before`` or ``after``) and field: in how
    many messages it occurs, in how many it has a value, and where it was seen
    first and last.
    """
    inputs = Inputs(spark, base)
    found = reduce(DataFrame.unionByName, [ignored_fields(inputs.raw(n), C.SHAPE_OF_FEED[n]) for n in READ_FEEDS])
    # Landing copies of a message share its position.
    once = found.groupBy("feed", "place", "field", "seq").agg(F.max("filled").alias("filled"))
    return once.groupBy("feed", "place", "field").agg(
        F.count("*").alias("messages"), F.count_if("filled").alias("filled"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))


COMPARED = sorted(c for c in C.PAYMENT_IMAGE_COLS if c != "id")


def contradicted_images(changes: DataFrame, chunks: SeqChunks = SINGLE) -> DataFrame:
    """Payment changes whose before image differs from the payment as earlier changes left it.

    A payment has the latest value of every field since its last deletion.  An
    image is compared in the fields it holds.  Returns one row per such change,
    and per change of a payment that isn't there: see :func:`lost_changes`.
    """
    fields = [f"now_{c}" for c in COMPARED]
    changed = C.drop_deletes(changes).select("feed", "seq", C.patched("id").alias("id"), F.lit(True).alias("written"),
                                             *[C.patched(c).alias(f"now_{c}") for c in COMPARED])
    seen = changes.where("has_before and before_id is not null").select(
        "feed", "seq", F.col("before_id").alias("id"), F.when(~F.col("has_after"), True).alias("deleted"), F.lit(True).alias("asks"),
        *[f"before_{c}" for c in COMPARED])
    # A change that asks about a payment and writes it is one row, so that positions stay unique.
    events = changed.where("id is not null").join(seen, ["feed", "seq", "id"], "full").withColumn("_payment", F.concat_ws("/", "feed", "id"))
    states = running_latest(events, "_payment", ["written", "deleted", *fields], chunks).where("asks")
    since = F.coalesce("deleted.at", F.lit(-1))
    known = F.coalesce(F.col("written.at") > since, F.lit(False))
    now = {c: F.when(F.col(f"now_{c}.at") > since, F.col(f"now_{c}.value")) for c in COMPARED}
    differing = F.concat_ws(",", *[F.when(F.col(f"before_{c}").isNotNull() & ~F.col(f"before_{c}").eqNullSafe(now[c]), F.lit(c)) for c in COMPARED])
    return states.select("feed", "seq", F.col("id").alias("payment_id"), known.alias("known"), F.when(known, differing).alias("fields"),
                         F.when(known, F.col("written.at")).alias("stored_seq")).where("not known or fields != ''")


def lost_changes(spark: SparkSession, base: str, options: EngineOptions = EngineOptions()) -> DataFrame:
    """Signs of payment changes that were lost or came out of order.

    A change tells what its payment was like before.  Where that contradicts
    the feed's earlier changes, one is missing.  ``known`` says whether the
    payment was there at all, ``fields`` which fields differ, and ``stored_seq``
    where the payment was last written.  Redeliveries are ignored.
    """
    inputs = Inputs(spark, base)
    changes = C.payment_changes(first_deliveries(inputs.raws(S.PAYMENT_FEEDS)), dedupe=False)
    return contradicted_images(changes, inputs.chunks(S.PAYMENT_FEEDS, options.chunk_rows, options.split))


# Reference SQL (DuckDB): payments are numbered by deletion into lives, and each
# field is the last one filled earlier in the same life.
LOST_CHANGES_SQL = f"""
WITH raw AS (
    SELECT 'payment_feed' AS feed, seq, value FROM payment_feed
    UNION ALL SELECT 'legacy_payment_feed', seq, value FROM legacy_payment_feed
),
first_seen AS (SELECT feed, min(seq) AS seq FROM raw WHERE value IS NOT NULL GROUP BY feed, value),
d AS (SELECT c.* FROM ({DECODE_PAYMENT_CHANGES_SQL}) c JOIN first_seen USING (feed, seq)),
steps AS (
    SELECT feed, seq, 1 AS step, before_id AS id, false AS written, {", ".join(f"NULL AS {c}" for c in COMPARED)}
    FROM d WHERE has_before AND before_id IS NOT NULL
    UNION ALL
    SELECT feed, seq, 2, before_id, NULL, {", ".join("NULL" for _ in COMPARED)} FROM d WHERE has_before AND NOT has_after AND before_id IS NOT NULL
    UNION ALL
    SELECT feed, seq, 3, coalesce(after_id, before_id), true, {", ".join(f"coalesce(after_{c}, before_{c})" for c in COMPARED)}
    FROM d WHERE has_after AND coalesce(after_id, before_id) IS NOT NULL
),
lives AS (
    SELECT *, count(*) FILTER (WHERE step = 2) OVER (PARTITION BY feed, id ORDER BY seq, step) AS life FROM steps
),
stored AS (
    SELECT feed, seq, step, id, max(CASE WHEN written THEN seq END) OVER w AS stored_seq,
           {", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in COMPARED)}
    FROM lives WINDOW w AS (PARTITION BY feed, id, life ORDER BY seq, step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * FROM (
    SELECT s.feed, s.seq, s.id AS payment_id, stored_seq IS NOT NULL AS known,
           CASE WHEN stored_seq IS NOT NULL THEN concat_ws(',', {", ".join(f"CASE WHEN before_{c} IS NOT NULL AND before_{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in COMPARED)}) END AS fields,
           stored_seq
    FROM stored s JOIN d ON d.feed = s.feed AND d.seq = s.seq WHERE step = 1
) WHERE NOT known OR fields <> ''
"""
