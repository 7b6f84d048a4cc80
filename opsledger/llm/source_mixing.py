"""Mix the documents of several sources to target weights, repeating each at most a few times.

Built from DataFrame functions only.  Sizes are word counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

#: More sources than this are joined by key instead of being sent to every executor.
BROADCAST_SOURCES = 20_000
SALTS = 32
_BUCKET_BITS = 12
_BEFORE_ALL, _AFTER_ALL = -(1 << 63), (1 << 63) - 1


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fill_to_weights(sources: DataFrame, epochs: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``: its share of ``epochs`` times all sizes.

    ``sources`` has one row per source with ``source_size`` and a positive
    ``weight``.  A source whose share exceeds ``max_epochs`` times its size is
    clamped there and the excess is shared again by weight, until no share is too
    large.  If the sources together can't hold the total, all are clamped.
    Only sums reach Spark's driver, never the sources themselves."""
    limit = F.col("source_size") * F.lit(float(max_epochs))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0  # words for each unit of weight
    while True:
        clamped = F.col("weight") * F.lit(level) >= limit
        held, open_weight = sources.agg(F.sum(F.when(clamped, limit)),
                                        F.sum(F.when(~clamped, F.col("weight")))).first()
        if not open_weight:
            break
        raised = (epochs * total - (held or 0.0)) / float(open_weight)
        if raised <= level:
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def _order(seed: int) -> Column:
    """Seeded position of a document in its source, the same in every run."""
    return F.xxhash64(F.col("doc_id"), F.lit(seed))


def _one_more(size: Column) -> Column:
    """Whether a document at ``place`` gets one copy more by ``steps``.

    ``size`` is only evaluated behind the first document that did not fit."""
    place = F.col("place")
    limit = F.get(F.filter("steps", lambda step: (step["after"] < place) & (place < step["until"])), 0)["limit"]
    return F.when(limit.isNull(), False).when(limit == float("inf"), True).otherwise(size <= limit)


def _next_misfits(placed: DataFrame, states: DataFrame) -> DataFrame:
    """For each source the first document behind ``after``, among those up to ``limit``,
    that does not fit into ``rest`` any more: its place ``until``, and what is ``left`` there.

    It is found from sums over buckets of positions, then within the one bucket where
    the rest is used up: no source is sorted as a whole."""
    bucket = F.shiftright("place", 64 - _BUCKET_BITS)
    ahead = (F.col("place") > F.col("after")) & (F.col("size") <= F.col("limit"))
    state = ["source", "after", "limit", "rest"]
    by_bucket = (_join_source(placed, states).where(ahead).groupBy(*state, bucket.alias("bucket"))
                 .agg(F.sum("size").alias("bucket_size")))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    met = (by_bucket.withColumn("before", before).where("before <= rest and before + bucket_size > rest")
           .select(*state, "before", F.col("bucket").alias("met_bucket")).checkpoint())
    by_place = (_join_source(placed, met).where(ahead & (bucket == F.col("met_bucket")))
                .groupBy("source", "rest", "before", "place").agg(F.sum("size").alias("size")))
    reached = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("place"))
    return (by_place.withColumn("reached", reached).where("reached > rest").groupBy("source")
            .agg(F.min(F.struct("place", (F.col("rest") - F.col("reached") + F.col("size")).alias("left")))
                 .alias("misfit"))
            .select(F.col("source").alias("misfit_source"), F.col("misfit.place").alias("until"), "misfit.left"))


def _with_steps(sizes: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """Add to each source ``whole``, the copies that every document gets, ``steps``, the
    stretches of positions where documents up to a limit get one more, and ``last``, the
    position of the one other document that best fills what is then left of the target.

    Documents are taken in seeded order.  One that does not fit is passed over, and the
    next stretch goes on with those that do, until less than a usual document is left."""
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    goals = (targets.withColumn("whole", whole)
             .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size")))
    placed = sizes.where("size > 0").select("source", "size", _order(seed).alias("place"))
    usual = placed.groupBy("source").agg(F.percentile_approx("size", 0.5).alias("usual"))
    states = _join_source(usual, goals.select("source", "rest")).select(
        "source", "usual", F.lit(_BEFORE_ALL).alias("after"), F.lit(float("inf")).alias("limit"), "rest").checkpoint()
    stretches = states.limit(0).withColumn("until", F.lit(_AFTER_ALL))
    while not states.isEmpty():
        misfits = _next_misfits(placed, states.drop("usual"))
        ended = states.join(misfits, F.col("source").eqNullSafe(F.col("misfit_source")), "left").checkpoint()
        stretches = stretches.unionByName(
            ended.withColumn("until", F.coalesce("until", F.lit(_AFTER_ALL))).drop("misfit_source", "left"))
        states = ended.where("left >= usual").select(
            "source", "usual", F.col("until").alias("after"), F.col("left").alias("limit"), F.col("left").alias("rest"))
    steps = (stretches.groupBy(F.col("source").alias("step_source"))
             .agg(F.collect_list(F.struct("after", "until", "limit")).alias("steps")))
    stepped = (goals.join(steps, F.col("source").eqNullSafe(F.col("step_source")), "left")
               .drop("step_source").checkpoint())
    chosen = _join_source(placed, stepped.select("source", "rest", "steps")).select(
        "source", "size", "place", "rest", _one_more(F.col("size")).alias("chosen"))
    left = (chosen.groupBy("source", "rest")
            .agg(F.sum(F.when(F.col("chosen"), F.col("size")).otherwise(0)).alias("filled"))
            .select("source", (F.col("rest") - F.col("filled")).alias("left")).checkpoint())
    misses = F.abs(F.col("size") - F.col("left"))
    last = (_join_source(chosen.where("not chosen"), left).where(misses < F.col("left"))
            .groupBy(F.col("source").alias("last_source")).agg(F.min(F.struct(misses, "place")).alias("best"))
            .select("last_source", F.col("best.place").alias("last")))
    return stepped.join(last, F.col("source").eqNullSafe(F.col("last_source")), "left").drop("last_source")


def _join_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Inner join on ``source``, null matching null, with large sources dealt over many tasks."""
    named = sources.withColumnRenamed("source", "joined_source")
    same = F.col("source").eqNullSafe(F.col("joined_source"))
    if sources.count() <= BROADCAST_SOURCES:
        return rows.join(F.broadcast(named), same).drop("joined_source")
    salted = named.withColumn("joined_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return (rows.withColumn("salt", F.floor(F.rand(0) * SALTS).cast("int"))
            .join(salted, same & (F.col("salt") == F.col("joined_salt")))
            .drop("joined_source", "joined_salt", "salt"))


def plan_mix(documents: DataFrame, weights: DataFrame, epochs: float, max_epochs: float,
             seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Sized documents (``doc_id``, ``source``, ``size``), and the plan of every source.

    ``weights`` holds ``source`` and ``weight``.  The plan has ``source_size``,
    ``target``, ``whole``, ``steps`` and ``last``; see :func:`copies`."""
    ensure_checkpoint_dir(documents.sparkSession)
    sizes = documents.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = _join_source(sources, weights).checkpoint()
    return sizes, _with_steps(sizes, fill_to_weights(weighed, epochs, max_epochs), seed).checkpoint()


def copies(rows: DataFrame, plan: DataFrame, seed: int = 0, size: Column | None = None) -> DataFrame:
    """Add ``n_copies``, ``source_size`` and ``target`` to rows with ``doc_id`` and ``source``.

    ``size`` gives the words of a row, by default its column of that name."""
    extra = (_one_more(F.col("size") if size is None else size)
             | F.coalesce(F.col("place") == F.col("last"), F.lit(False)))
    return (_join_source(rows.withColumn("place", _order(seed)),
                         plan.select("source", "source_size", "target", "whole", "steps", "last"))
            .withColumn("n_copies", F.col("whole") + extra.cast("long")).drop("whole", "steps", "last", "place"))


def cyclic_weights(documents: DataFrame, cycle: tuple[int, ...] = (3, 1, 2)) -> DataFrame:
    """A weight for each source, in turn from ``cycle``; sources by code point, null last.

    Ranges of sources are numbered apart, each from the number of sources before it."""
    ensure_checkpoint_dir(documents.sparkSession)
    order = F.col("source").asc_nulls_last()
    ranged = (documents.select("source").distinct().repartitionByRange(order).sortWithinPartitions(order)
              .checkpoint().select("source", F.spark_partition_id().alias("part"),
                                   F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("within")))
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")
    offsets = ranged.groupBy("part").agg(F.count(F.lit(1)).alias("n")).select("part", before.alias("before"))
    pick = F.element_at(F.array(*map(F.lit, cycle)), ((F.col("before") + F.col("within")) % len(cycle) + 1).cast("int"))
    return ranged.join(F.broadcast(offsets), "part").select("source", pick.alias("weight"))


def mixed_documents(documents: DataFrame, epochs: float = 1.5, max_epochs: float = 2.0,
                    seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, columns unchanged."""
    _, plan = plan_mix(documents, cyclic_weights(documents), epochs, max_epochs, seed)
    named = documents.select(F.struct(*documents.columns).alias("document"), "doc_id", "source")
    taken = copies(named, plan, seed, count_words(F.col("document.text"))).where("n_copies > 0")
    return (taken.select("document", F.explode(F.sequence(F.lit(1), F.col("n_copies"))))
            .select("document.*"))


def document_mix(spark: SparkSession, root: str, epochs: float = 1.5,
                 max_epochs: float = 2.0) -> DataFrame:
    """How many words of each document the mix takes, with its source's size and target.

    Documents without words are listed with nothing taken."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    sizes, plan = plan_mix(documents, cyclic_weights(documents), epochs, max_epochs)
    return copies(sizes, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"))
