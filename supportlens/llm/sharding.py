"""Uniform random sharding with exact shard sizes, in DataFrame operations only.

A uniform shuffle of n rows into shards of fixed sizes can be split in two
steps that need no common random state.  First the communication matrix is
drawn: how many rows each source block sends to each target cell, with all
sizes fixed.  Its law is hypergeometric.  Then every block permutes its own
rows, cuts the order at the drawn counts, and every cell permutes what it got.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from .frames import read_table

#: Source blocks are drawn in two levels of this many, so BLOCKS = FAN_OUT ** 2.
FAN_OUT = 16


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) * F.lit(2.0**-53)


def _hypergeometric(u: Column, total: Column, marked: Column, drawn: Column) -> Column:
    """How many of ``marked`` among ``total`` rows are in a draw of ``drawn``, by inversion at ``u``.

    The weights follow from their ratios.  Sums run over ten standard
    deviations around the mean, beyond which no double can tell them from 0.
    """
    share = marked / F.greatest(total, F.lit(1))
    mean = drawn * share
    spread = F.sqrt(mean * (1 - share) * (total - drawn) / F.greatest(total - 1, F.lit(1))) * 10
    low = F.greatest(F.lit(0), drawn + marked - total, F.floor(mean - spread - 10)).cast("long")
    high = F.least(marked, drawn, F.ceil(mean + spread + 30)).cast("long")

    def ratio(k: Column) -> Column:
        return (marked - k) * (drawn - k) / ((k + 1) * (total - marked - drawn + k + 1)).cast("double")

    def weigh(values: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"))
        return F.aggregate(
            values, start, lambda a, k: F.struct((a["w"] * ratio(k)).alias("w"), (a["sum"] + a["w"]).alias("sum")), lambda a: a["sum"]
        )

    def pick(values: Column, goal: Column) -> Column:
        start = F.struct(F.lit(1.0).alias("w"), F.lit(0.0).alias("sum"), F.lit(None).cast("long").alias("k"))
        return F.aggregate(
            values,
            start,
            lambda a, k: F.struct(
                (a["w"] * ratio(k)).alias("w"),
                (a["sum"] + a["w"]).alias("sum"),
                F.coalesce(a["k"], F.when(a["sum"] + a["w"] > goal, k)).alias("k"),
            ),
            lambda a: F.coalesce(a["k"], F.element_at(values, -1)),
        )

    return _let(F.sequence(low, high), lambda values: _let(u * weigh(values), lambda goal: pick(values, goal)))


def _deal(room: Column, sizes: Column, *salt: Column) -> Column:
    """Deal groups of the given sizes into cells with ``room`` left; one array of counts for each group."""

    def one_group(room: Column, size: Column, group: Column) -> Column:
        total = F.aggregate(room, F.lit(0).cast("long"), lambda a, x: a + x)
        start = F.struct(total.alias("total"), size.alias("left"), F.array().cast("array<long>").alias("out"))

        def one_cell(a: Column, cell: Column) -> Column:
            u = _uniform(*salt, group, F.size(a["out"]))
            return _let(
                _hypergeometric(u, a["total"], cell, a["left"]),
                lambda k: F.struct((a["total"] - cell).alias("total"), (a["left"] - k).alias("left"), F.array_append(a["out"], k).alias("out")),
            )

        return F.aggregate(room, start, one_cell, lambda a: a["out"])

    start = F.struct(room.alias("room"), F.array().cast("array<array<long>>").alias("out"))
    return F.aggregate(
        sizes,
        start,
        lambda a, size: _let(
            one_group(a["room"], size, F.size(a["out"])),
            lambda got: F.struct(F.zip_with(a["room"], got, lambda x, y: x - y).alias("room"), F.array_append(a["out"], got).alias("out")),
        ),
        lambda a: a["out"],
    )


def _part_start(total: Column, parts: int | Column, i: Column) -> Column:
    """First row of part ``i`` when ``total`` rows are cut into parts at most one row apart."""
    return (i * F.floor(total / parts) + F.least(i, total % parts)).cast("long")


def _communication_matrix(counts: DataFrame, shards: int, cells: int, seed: int) -> DataFrame:
    """Per block: ``total`` rows of the table, and ``ends``, the running sum of its rows for each cell."""
    spark = counts.sparkSession
    sizes = spark.range(FAN_OUT**2).withColumnRenamed("id", "block").join(counts, "block", "left")
    groups = sizes.groupBy(F.floor(F.col("block") / FAN_OUT).alias("part")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("block", F.coalesce("count", F.lit(0)).alias("n")))), lambda x: x["n"]).alias("sizes")
    )
    part_size = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x)
    root = groups.agg(F.transform(F.array_sort(F.collect_list(F.struct("part", part_size.alias("n")))), lambda x: x["n"]).alias("parts"))
    root = root.withColumn("total", F.aggregate("parts", F.lit(0).cast("long"), lambda a, x: a + x))

    def room(i: Column) -> Column:
        shard, cell = F.floor(i / cells), i % cells
        size = _part_start(F.col("total"), shards, shard + 1) - _part_start(F.col("total"), shards, shard)
        return _part_start(size, cells, cell + 1) - _part_start(size, cells, cell)

    by_part = root.select("total", F.posexplode(_deal(F.transform(F.sequence(F.lit(0), F.lit(shards * cells - 1)), room), F.col("parts"), F.lit(seed))).alias("part", "room"))
    by_block = by_part.join(groups, "part").select(
        "total", "part", F.posexplode(_deal(F.col("room"), F.col("sizes"), F.lit(seed), F.col("part"))).alias("i", "counts")
    )
    running = F.aggregate(
        "counts", F.array().cast("array<long>"), lambda a, x: F.array_append(a, x + F.coalesce(F.get(a, F.size(a) - 1), F.lit(0)))
    )
    return by_block.select((F.col("part") * FAN_OUT + F.col("i")).alias("block"), "total", running.alias("ends"))


def shuffle_into_shards(df: DataFrame, shards: int, key: Sequence[str], *, cells: int = 8, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Every assignment with shard sizes at most one row apart is equally likely.
    It depends on ``seed`` and the columns ``key`` alone, which should tell
    rows apart; rows with equal keys are interchangeable and stay in one block.
    Null keys are keys like others.  An empty table stays empty.  Columns of
    the input named like the new ones are replaced.

    Rows go through two exchanges: one to the 256 source blocks, one to the
    ``shards * cells`` target cells, each a contiguous part of a shard.
    """
    kept = [c for c in df.columns if c.lower() not in ("shard", "slot")]
    rows = df.select(F.struct(*kept).alias("row"), *(F.xxhash64(F.lit(seed + i), *key).alias(f"h{i}") for i in range(3)))
    rows = rows.withColumn("block", F.pmod("h0", F.lit(FAN_OUT**2)))
    matrix = _communication_matrix(rows.groupBy("block").count(), shards, cells, seed)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("block").orderBy("h1", "h0")) - 1)

    def narrow(a: Column, _: Column) -> Column:
        """One step of a binary search for the first cell that ends after the rank."""
        middle = F.floor((a["low"] + a["high"]) / 2).cast("int")
        after = F.get("ends", middle) > F.col("rank")
        return F.struct(F.when(after, a["low"]).otherwise(middle + 1).alias("low"), F.when(after, middle).otherwise(a["high"]).alias("high"))

    last = shards * cells - 1
    cell = F.aggregate(
        F.sequence(F.lit(0), F.lit(last.bit_length())), F.struct(F.lit(0).alias("low"), F.lit(last).alias("high")), narrow, lambda a: a["low"]
    )
    # The matrix has 256 rows of shards * cells numbers, whatever the table's size.
    sent = ranked.join(F.broadcast(matrix), "block").select("row", "h1", "h2", "total", cell.alias("cell"))
    shard = F.floor(F.col("cell") / cells)
    size = _part_start(F.col("total"), shards, shard + 1) - _part_start(F.col("total"), shards, shard)
    place = F.row_number().over(Window.partitionBy("cell").orderBy("h2", "h1")) - 1
    return sent.select("row.*", shard.cast("int").alias("shard"), (_part_start(size, cells, F.col("cell") % cells) + place).alias("slot"))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shuffle_into_shards(documents, 40, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
