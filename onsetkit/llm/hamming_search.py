"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into segments, and each segment has an index of its own.
Two codes at distance d agree in some segment up to d / segments bits.  So a
search that has looked at all segment values within a radius has seen every code
up to a certain distance.  The radius grows until a query's k-th best verified
distance is covered; the number of segments still to be searched at the next
radius follows from that distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from onsetkit.llm.tables import read, small, stored

SEGMENTS = 4
BITS = 64 // SEGMENTS
NEIGHBOURS = 10


def sign_code(vector: Column) -> Column:
    """A 64-bit code of signs.  Bit i is set if the sum of the elements i, i + 64,
    i + 128, ... is positive, so every element counts at any vector length."""
    def bit(i: Column) -> Column:
        total = F.aggregate(F.sequence(i, F.greatest(i, F.size(vector) - 1), F.lit(64)), F.lit(0.0),
                            lambda a, j: a + F.coalesce(F.nanvl(F.get(vector, j).cast("double"), F.lit(0.0)), F.lit(0.0)))
        return F.when(total > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.transform(F.sequence(F.lit(0), F.lit(63)), bit), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def segment(code: Column, i: int) -> Column:
    return F.shiftrightunsigned(code, i * BITS).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")


def _lowest_ids(codes: DataFrame, n: int) -> DataFrame:
    """The n lowest ids of each code: others can't be among its n nearest.
    Taken from parts of each code first, so one frequent code isn't gathered whole."""
    lowest = lambda ids: F.slice(F.sort_array(ids), 1, n)
    return (codes.groupBy("code", F.pmod(F.xxhash64("id"), F.lit(256)).alias("part")).agg(lowest(F.collect_set("id")).alias("ids"))
            .groupBy("code").agg(lowest(F.flatten(F.collect_list("ids"))).alias("ids")))


def nearest(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest rows of ``codes`` for each row of ``queries`` (both: id, code).

    Returns id, rank (from 1), neighbour_id and distance (differing bits), by
    distance and then neighbour_id.  A row is not its own neighbour; another row
    with the same code is, at distance 0.  Rows with a null id or code are left
    out.  With fewer than k other rows all are returned."""
    whole = lambda df: df.where(F.col("id").isNotNull() & F.col("code").isNotNull()).select("id", "code")
    codes, queries = stored(whole(codes).distinct(), "codes"), stored(whole(queries).distinct(), "code-queries")
    rows = stored(_lowest_ids(codes, k + 1), "lowest-ids")
    index = small(stored(rows.select("code", F.posexplode(F.array(*[segment(F.col("code"), i) for i in range(SEGMENTS)])).alias("segment", "value")), "segments"))
    masks = stored(codes.sparkSession.range(1 << BITS).groupBy(F.bit_count("id").cast("int").alias("radius"))
                   .agg(F.collect_list(F.col("id").cast("int")).alias("masks")), "masks")

    place = Window.partitionBy("query").orderBy("distance", "neighbour_id")
    # The radius is a stored column, so that masks are joined by it.
    active = stored(queries.select(F.col("code").alias("query")).distinct().withColumns(
        {"kth": F.lit(65), "todo": F.lit(SEGMENTS), "radius": F.lit(0)}), "active")
    best = None
    for radius in range(BITS + 1):
        segments = F.array(*[F.struct(F.lit(i).alias("segment"), segment(F.col("query"), i).alias("own")) for i in range(SEGMENTS)])
        probes = (
            active.join(F.broadcast(masks), "radius")
            .select("query", "kth", "masks", F.inline(F.slice(segments, 1, F.col("todo"))))
            .select("query", "kth", "segment", "own", F.explode("masks").alias("mask"))
            .select("query", "kth", "segment", F.col("own").bitwiseXOR(F.col("mask")).alias("value"))
        )
        apart = [F.bit_count(segment(F.col("query").bitwiseXOR(F.col("code")), i)) for i in range(SEGMENTS)]
        # A code is met again in later segments and radii; only the first meeting counts.
        first = F.lit(True)
        for i, bits in enumerate(apart):
            first &= F.when(F.col("segment") > i, bits > radius).otherwise(bits >= radius)
        met = (
            probes.join(index, ["segment", "value"]).where(first)
            .withColumn("distance", F.bit_count(F.col("query").bitwiseXOR(F.col("code")))).where(F.col("distance") <= F.col("kth"))
            .join(small(rows), "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
        )
        best = stored((met if best is None else best.unionByName(met))
                      .withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k + 1).drop("rank"), f"nearest-{radius}")
        kth = best.groupBy("query").agg(F.when(F.count(F.lit(1)) > k, F.max("distance")).alias("found"))
        # Searched so far: all codes up to distance SEGMENTS * (radius + 1) - 1.  Each more segment covers one more.
        left = F.coalesce(F.col("found"), F.lit(65)) - SEGMENTS * (radius + 1) + 1
        active = stored(
            active.select("query").join(kth, "query", "left")
            .select("query", F.coalesce("found", F.lit(65)).alias("kth"), F.least(left, F.lit(SEGMENTS)).alias("todo"), F.lit(radius + 1).alias("radius"))
            .where(F.col("todo") > 0), f"active-{radius}")
        if active.isEmpty():
            break
    mine = Window.partitionBy("id").orderBy("distance", "neighbour_id")
    return (
        queries.join(best, F.col("code") == F.col("query")).where(F.col("id") != F.col("neighbour_id"))
        .withColumn("rank", F.row_number().over(mine)).where(F.col("rank") <= k)
        .select("id", "rank", "neighbour_id", "distance")
    )


def nearest_codes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes among all embeddings, for every vec_id divisible by 20."""
    codes = read(spark, data_dir, "embeddings").where(F.size("embedding") > 0).select(F.col("vec_id").alias("id"), sign_code(F.col("embedding")).alias("code"))
    return nearest(codes, codes.where(F.col("id") % 20 == 0)).withColumnRenamed("id", "vec_id")
