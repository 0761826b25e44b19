"""Folding payment changes into bills.

A bill starts with initiator 0, no type, state 0 and no payments.  Each
payment change, in arrival order, (1) sets the initiator from the payer when it
is still 0, (2) when it opens the bill (``isFirst``) overwrites initiator,
type and state, and (3) appends the repaired payment.  Steps 1–2 read the raw
after image; step 3 the patched one.

The fold needs no per-row code.  Let an *epoch* be the stretch of a bill from
one opening change to the next.  Then after any change:

* ``type`` and ``state`` are those of the epoch's opening change (none and 0
  before the first one);
* ``initiator`` is the first non-zero payer id seen in the epoch so far, or 0;
* the payment list is every patched payment so far, in arrival order.

These are running aggregates, computed with the chunked two-level scan of
:mod:`perkflow.operators.chunks`: a long bill (the shared ``"null"`` bill, for
one) is split into seq chunks, each chunk is scanned locally, and chunk
summaries carry counts, the last opening change and the initiator across
chunks.  A stored bill state enters as chunk ``-1``, which is how incremental
runs and micro-batches continue a fold.

Bill headers (one row per change) and payments (one row per position) are kept
apart: the engine joins only headers, and the full bill after a change is the
header joined to payments ``1..pos``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from perkflow import schemas as S
from perkflow.functions.keys import bill_state, key_text
from perkflow.operators.changes import PAYMENT_IMAGE_COLS, drop_deletes, fold_reject_reason, patched
from perkflow.operators.chunks import CHUNK, SEED_CHUNK, SINGLE, SeqChunks, materialize_once

PAYMENT_COLS = [f"payment_{c}" for c in PAYMENT_IMAGE_COLS]
HEADER_COLS = [
    "seq", "feed", "msg_ts", "bill_key", "pos", "initiator_id", "type", "state", "actor_key", "amount_total",
]
# What the headers are made of; the fold takes rows with or without the rest of the payment.
HEADER_INPUT_COLS = ["seq", "feed", "msg_ts", "bill_key", "_f", "_u", "_type", "_state", "payment_amount"]
BLOCK = 128  # payments that are joined to a bill's changes as one row
# Stored per-bill state: enough to continue the fold.
STATE_DDL = (
    "bill_key string, cnt bigint, last_first struct<seq: bigint, type: string, state: int>, "
    "initiator bigint, amount_total double, last_seq bigint"
)


def fold_input(changes: DataFrame, null_before: str = "keep") -> DataFrame:
    """Changes the fold takes: surviving, foldable, with raw header fields and patched payment."""
    return (
        drop_deletes(changes)
        .where(fold_reject_reason().isNull())
        .select(
            "seq",
            "feed",
            "msg_ts",
            key_text(F.col("after_bill_id")).alias("bill_key"),
            F.col("after_is_first").alias("_f"),
            F.col("after_user_id").alias("_u"),
            F.col("after_type").alias("_type"),
            bill_state(F.col("after_status")).alias("_state"),
            *[patched(c, null_before).alias(f"payment_{c}") for c in PAYMENT_IMAGE_COLS],
        )
    )


def _nonzero(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != F.lit(0)), c)


def _distinct(r: DataFrame, part: list[str], dedupe: bool) -> DataFrame:
    """Drop landing copies (equal seq) inside the current partitioning, in the order that the scan sorts by anyway."""
    if not dedupe:
        return r
    before = F.lag("seq").over(Window.partitionBy(*part).orderBy("seq"))
    return r.withColumn("_before", before).where(~F.col("seq").eqNullSafe(F.col("_before"))).drop("_before")


def _first_struct() -> Column:
    return F.when(F.col("_f"), F.struct(F.col("seq"), F.col("_type").alias("type"), F.col("_state").alias("state")))


def _local_scan(r: DataFrame, part: list[str]) -> DataFrame:
    """Running values within each partition of ``part``, in seq order."""
    run = Window.partitionBy(*part).orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    r = (
        r.withColumn("_lcnt", F.count(F.lit(1)).over(run))
        .withColumn("_lsum", F.sum(F.coalesce(F.col("payment_amount"), F.lit(0.0))).over(run))
        .withColumn("_lepoch", F.sum(F.col("_f").cast("int")).over(run))
        .withColumn("_llast", F.max(_first_struct()).over(run))
    )
    epoch_run = (
        Window.partitionBy(*part, "_lepoch").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return r.withColumn("_linit", F.first(_nonzero(F.col("_u")), ignorenulls=True).over(epoch_run))


def _summaries(r: DataFrame) -> DataFrame:
    """One row per (bill key, chunk): what the chunk passes on to later chunks."""
    return r.groupBy("bill_key", CHUNK).agg(
        F.count(F.lit(1)).alias("cnt"),
        F.sum(F.coalesce(F.col("payment_amount"), F.lit(0.0))).alias("amt"),
        F.max(F.col("_f").cast("int")).alias("has_first"),
        F.max(_first_struct()).alias("last_first"),
        F.coalesce(F.max_by("_linit", "seq"), F.lit(0).cast("bigint")).alias("value"),
        F.max("seq").alias("last_seq"),
    )


def fold_lines(
    rows: DataFrame,
    chunks: SeqChunks = SINGLE,
    state: DataFrame | None = None,
    dedupe: bool = True,
) -> tuple[DataFrame, DataFrame]:
    """The fold as one table: headers and the payment appended, one row per change.

    Returns ``(folded, end_state)``; see :func:`fold`.
    """
    hot, base = None, None
    if not chunks.single:
        base = materialize_once(rows)
        if state is None:
            hot = chunks.hot_keys(base, "bill_key")
    # Every bill in one piece: no chunks, or no bill larger than a chunk.
    whole = chunks.single or (hot is not None and not hot)
    if whole:
        part = ["bill_key"]
        r = chunks.by_key((rows if base is None else base).withColumn(CHUNK, F.lit(0).cast("bigint")), *part)
        if state is not None:
            # A stored bill carries straight into the run's only chunk.
            carried0 = state.select(
                "bill_key",
                F.col("cnt").alias("cnt_before"),
                F.col("amount_total").alias("amt_before"),
                F.col("last_first").alias("first_before"),
                F.col("initiator").alias("init_before"),
            )
            r = r.join(carried0, "bill_key", "left")
        r = _local_scan(_distinct(r, part, dedupe), part)
        summ = _summaries(r)
    else:
        # Written once: the summaries read a narrow projection of the split
        # bills, the rows are shuffled once and meet the values carried into
        # their chunk.
        part = ["bill_key", CHUNK]
        base = base.withColumn(CHUNK, chunks.chunk_of(F.col("bill_key"), F.col("seq"), hot))
        split_rows = base if hot is None else base.where(F.col("bill_key").isin(hot))
        narrow = split_rows.select(*part, "seq", "_f", "_u", "_type", "_state", "payment_amount")
        summ = _summaries(_local_scan(_distinct(chunks.by_key(narrow, *part), part, dedupe), part))
        r = chunks.by_key(base, *part)

    if state is not None:
        summ = summ.unionByName(
            state.select(
                "bill_key",
                F.lit(SEED_CHUNK).cast("bigint").alias(CHUNK),
                F.col("cnt"),
                F.col("amount_total").alias("amt"),
                F.col("last_first").isNotNull().cast("int").alias("has_first"),
                "last_first",
                F.col("initiator").alias("value"),
                "last_seq",
            )
        )

    if whole:
        carried = None
        ends = summ.select(
            "bill_key",
            "cnt",
            "last_first",
            F.col("value").alias("initiator"),
            F.col("amt").alias("amount_total"),
            "last_seq",
        )
    else:
        by_key = Window.partitionBy("bill_key").orderBy(CHUNK)
        before = by_key.rowsBetween(Window.unboundedPreceding, -1)
        upto = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        s = (
            summ.withColumn("cnt_before", F.coalesce(F.sum("cnt").over(before), F.lit(0).cast("bigint")))
            .withColumn("amt_before", F.coalesce(F.sum("amt").over(before), F.lit(0.0)))
            .withColumn("first_before", F.max("last_first").over(before))
            .withColumn("_cepoch", F.sum("has_first").over(upto))
        )
        cep = Window.partitionBy("bill_key", "_cepoch").orderBy(CHUNK).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        s = s.withColumn(
            "init_end", F.coalesce(F.first(_nonzero(F.col("value")), ignorenulls=True).over(cep), F.lit(0).cast("bigint"))
        ).withColumn("init_before", F.coalesce(F.lag("init_end").over(by_key), F.lit(0).cast("bigint")))
        carried = s.where(F.col(CHUNK) != SEED_CHUNK).select(
            "bill_key", CHUNK, "cnt_before", "amt_before", "first_before", "init_before"
        )
        last = s.groupBy("bill_key").agg(
            F.max_by(
                F.struct(
                    (F.col("cnt_before") + F.col("cnt")).alias("cnt"),
                    F.greatest(F.col("first_before"), F.col("last_first")).alias("last_first"),
                    F.col("init_end").alias("initiator"),
                    (F.col("amt_before") + F.col("amt")).alias("amount_total"),
                ),
                F.col(CHUNK),
            ).alias("e"),
            F.max("last_seq").alias("last_seq"),
        )
        ends = last.select("bill_key", "e.cnt", "e.last_first", "e.initiator", "e.amount_total", "last_seq")

    if carried is None and state is not None:
        h = r
    elif carried is None:
        h = r.withColumn("cnt_before", F.lit(0).cast("bigint")).withColumn("amt_before", F.lit(0.0)).withColumn(
            "first_before", F.lit(None).cast("struct<seq: bigint, type: string, state: int>")
        ).withColumn("init_before", F.lit(0).cast("bigint"))
    else:
        h = _local_scan(_distinct(r.join(carried, ["bill_key", CHUNK], "left"), part, dedupe), part)

    in_epoch = F.col("_lepoch") > 0
    linit = F.coalesce(F.col("_linit"), F.lit(0).cast("bigint"))
    initiator = F.when(in_epoch, linit).otherwise(
        F.when(F.coalesce(F.col("init_before"), F.lit(0)) != 0, F.col("init_before")).otherwise(linit)
    )
    h = h.select(
        "seq",
        "feed",
        "msg_ts",
        "bill_key",
        (F.coalesce(F.col("cnt_before"), F.lit(0).cast("bigint")) + F.col("_lcnt")).alias("pos"),
        initiator.alias("initiator_id"),
        F.when(in_epoch, F.col("_llast.type")).otherwise(F.col("first_before.type")).alias("type"),
        F.coalesce(
            F.when(in_epoch, F.col("_llast.state")).otherwise(F.col("first_before.state")), F.lit(S.STATE_NONE)
        ).alias("state"),
        (F.coalesce(F.col("amt_before"), F.lit(0.0)) + F.col("_lsum")).alias("amount_total"),
        *[c for c in PAYMENT_COLS if c in rows.columns],
    ).withColumn("actor_key", F.col("initiator_id").cast("string"))
    headers = h.select(*HEADER_COLS)
    if (whole and state is not None) or hot:
        ends = end_state(headers, state)
    return h.select(*HEADER_COLS, *[c for c in PAYMENT_COLS if c in rows.columns]), ends


def fold_headers(rows: DataFrame, chunks: SeqChunks = SINGLE) -> DataFrame:
    """Only the headers of :func:`fold`: the other payment columns are neither written nor shuffled."""
    return fold_lines(rows.select(*HEADER_INPUT_COLS), chunks)[0].select(*HEADER_COLS)


def split_lines(folded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and payment lines of a folded table (``fold_lines`` output)."""
    return folded.select(*HEADER_COLS), folded.select("bill_key", "pos", *PAYMENT_COLS)


def fold(
    rows: DataFrame,
    chunks: SeqChunks = SINGLE,
    state: DataFrame | None = None,
    dedupe: bool = True,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold ``fold_input`` rows into bills.

    Returns ``(headers, payments, end_state)``:

    * headers: seq, feed, msg_ts, bill_key, pos, initiator_id, type, state,
      actor_key and amount_total (sum of the listed payment amounts);
    * payments: bill_key, pos and the twelve ``payment_*`` columns;
    * end_state: the stored bill state after these rows (``STATE_DDL``).

    ``state`` (``STATE_DDL``) continues bills folded by an earlier run.  With
    ``dedupe``, landing copies (equal seq) are dropped inside the fold's own
    shuffle.
    """
    folded, ends = fold_lines(rows, chunks, state, dedupe)
    headers, payments = split_lines(folded)
    return headers, payments, ends


def end_state(headers: DataFrame, state: DataFrame | None) -> DataFrame:
    """Bill state after a run: each touched bill from its last header, others as stored.

    The seq of a bill's last opening change is replaced by the seq of its
    last header; later runs only compare it with larger seqs.
    """
    last = headers.groupBy("bill_key").agg(
        F.max_by(
            F.struct(
                F.col("pos").alias("cnt"),
                F.when(F.col("state") > 0, F.struct(F.col("seq"), F.col("type"), F.col("state"))).alias("last_first"),
                F.col("initiator_id").alias("initiator"),
                F.col("amount_total"),
                F.col("seq").alias("last_seq"),
            ),
            "seq",
        ).alias("e")
    ).select("bill_key", "e.cnt", "e.last_first", "e.initiator", "e.amount_total", "e.last_seq")
    if state is None:
        return last
    kept = state.join(last.select("bill_key"), "bill_key", "left_anti")
    return kept.unionByName(last)


def _block(pos: Column) -> Column:
    return F.floor((pos - 1) / BLOCK)


def bill_blocks(headers: DataFrame) -> DataFrame:
    """Every change with the blocks of payments that its bill then has, one row per block."""
    spread = int(headers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return headers.select(
        "seq", "bill_key", "actor_key", "initiator_id", "type", "state", F.col("pos").alias("_upto"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), _block(F.col("pos")))).alias("_block"),
    ).repartition(spread, "bill_key", "_block")  # by number: few rows here become many, so tasks must not be merged


def bill_history(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """The whole bill after every change: one row per change and payment position.

    Payments are gathered in blocks of ``BLOCK`` positions.  A header at position
    ``k`` meets the blocks up to its own and takes their payments ``1..k``.  So the
    output, which grows with the square of a bill's length, is made after the
    last shuffle, and a long bill is spread over its blocks.
    """
    blocks = payments.groupBy("bill_key", _block(F.col("pos")).alias("_block")).agg(
        F.collect_list(F.struct(F.col("pos").alias("_pos"), *PAYMENT_COLS)).alias("_lines"))
    met = bill_blocks(headers).join(blocks, ["bill_key", "_block"]).select("*", F.inline("_lines"))
    return met.where(F.col("_pos") <= F.col("_upto")).select(
        "seq",
        F.col("_pos").cast("int").alias("pos"),
        "bill_key",
        "actor_key",
        "initiator_id",
        "type",
        "state",
        *PAYMENT_COLS,
    )


def bills(headers: DataFrame, payments: DataFrame) -> DataFrame:
    """Current bills: the last change's header with the full payment list."""
    last = headers.groupBy("bill_key").agg(
        F.max_by(F.struct("initiator_id", "type", "state"), "seq").alias("h"),
        F.count(F.lit(1)).alias("changes"),
        F.max("seq").alias("last_seq"),
    )
    return payments.join(last, "bill_key").select(
        "bill_key",
        F.col("pos").cast("int").alias("pos"),
        F.col("h.initiator_id").alias("initiator_id"),
        F.col("h.type").alias("type"),
        F.col("h.state").alias("state"),
        *PAYMENT_COLS,
        "changes",
        "last_seq",
    )
