"""Mixing document sources to target weights by Poisson replication.

Each source gets a repetition rate: the number of times its text is to be seen
on average.  A document's number of copies inverts the Poisson distribution
with that mean at a number drawn from a hash of its id, so a rerun, or a task
that runs again after a lost executor, gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskfold.llm.documents import carried, read_documents
from riskfold.session import cut_lineage

#: Weights of sources follow their size to this power: below 1, small sources gain.
TEMPERATURE = 0.7
SEED = 17
#: Sources up to this number are broadcast with their rates (some 100 bytes each).
MAX_BROADCAST_SOURCES = 50_000
#: exp(-rate) is 0 in double precision from about 745 on; higher rates are drawn in parts.
MAX_RATE = 700


def source_rates(
    docs: DataFrame,
    targets: dict[str | None, float] | None = None,
    *,
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
) -> DataFrame:
    """Mean number of copies for each source: source, rate.

    The mix holds ``epochs`` times the bytes of ``docs``, shared out by
    ``targets``, or by size to the power ``TEMPERATURE`` without them.  Sources
    that ``targets`` leaves out get rate 0.  The null source is one of its own;
    sources without any text get rate 1.
    """
    sizes = docs.groupBy(F.col(source_col).cast("string").alias("source")).agg(
        F.sum(F.octet_length(F.coalesce(F.col(text_col), F.lit("")))).alias("bytes")
    )
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("bytes").cast("double"), F.lit(TEMPERATURE)))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in targets.items()], "name string, weight double"
        )
        weighted = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select(
            "source", "bytes", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    totals = weighted.agg(F.sum("bytes").alias("all_bytes"), F.sum("weight").alias("all_weight"))
    share = F.try_divide("weight", "all_weight") * F.col("all_bytes") / F.nullif(F.col("bytes"), F.lit(0))
    rates = weighted.crossJoin(F.broadcast(totals)).select(
        "source", F.coalesce(share * F.lit(float(epochs)), F.lit(1.0)).alias("rate")
    )
    return cut_lineage(rates)


def unit_draw(*cols: Column) -> Column:
    """A number in [0, 1) that the columns' hash decides."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(2**53))


def poisson_inverse(draw: Column, rate: Column) -> Column:
    """Smallest k whose Poisson distribution function exceeds ``draw``, for rates up to ``MAX_RATE``.

    Terms are summed up to rate + 12 * sqrt(rate) + 20; what lies beyond is
    less than a double can tell from 1.
    """
    last = F.ceil(rate + F.sqrt(rate) * 12 + 20).cast("int")

    def add(state: Column, k: Column) -> Column:
        term = F.when(k == 0, F.exp(-rate)).otherwise(state["term"] * rate / k)
        total = state["total"] + term
        return F.struct(
            term.alias("term"),
            total.alias("total"),
            (state["k"] + F.when(total <= draw, 1).otherwise(0)).alias("k"),
        )

    start = F.struct(F.lit(0.0).alias("term"), F.lit(0.0).alias("total"), F.lit(0).alias("k"))
    count = F.aggregate(F.sequence(F.lit(0), last), start, add, lambda state: state["k"])
    return F.when(rate <= 0, 0).otherwise(count)


def poisson_copies(key: Column, rate: Column) -> Column:
    """A Poisson count with mean ``rate`` that the key decides.

    The sum of Poisson counts is one too, so a rate above ``MAX_RATE`` is split
    into equal parts, each with a draw of its own.
    """
    parts = F.ceil(rate / MAX_RATE).cast("int")
    counts = F.transform(F.sequence(F.lit(1), parts), lambda part: poisson_inverse(unit_draw(key, part), rate / parts))
    total = F.aggregate(counts, F.lit(0), lambda one, other: one + other)
    return F.when(rate > MAX_RATE, total).otherwise(poisson_inverse(unit_draw(key), rate))


def mix_sources(
    docs: DataFrame,
    targets: dict[str | None, float] | None = None,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    epochs: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` repeated to the target weights, in a globally shuffled order.

    Returns the columns of ``docs`` and ``copy``, numbered from 1 within a
    document (it replaces a column of that name).  Rows land in partitions, and
    in order within them, by a hash of id, text and copy number.

    Null ids and texts draw like any other value; rows equal in id and text
    draw the same number.  An empty table gives an empty result.
    """
    rates = source_rates(docs, targets, source_col=source_col, text_col=text_col, epochs=epochs)
    small = rates.count() <= MAX_BROADCAST_SOURCES
    rates = rates.select(F.col("source").alias("_rate_source"), F.col("rate").alias("_rate"))
    key = F.xxhash64(F.col(id_col), F.col(text_col), F.lit(seed))
    rows = carried(docs.drop("copy"), _source=F.col(source_col).cast("string"), _key=key)
    copies = (
        rows.join(F.broadcast(rates) if small else rates, F.col("_source").eqNullSafe(F.col("_rate_source")))
        .withColumn("_copies", poisson_copies(F.col("_key"), F.col("_rate")))
        .where(F.col("_copies") > 0)
        .select("row", "_key", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    )
    return (
        copies.withColumn("_order", F.xxhash64("_key", "copy"))
        .repartition("_order")
        .sortWithinPartitions("_order")
        .select("row.*", "copy")
    )


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table mixed to tempered source weights, for one epoch of text."""
    return mix_sources(read_documents(spark, data_dir))
