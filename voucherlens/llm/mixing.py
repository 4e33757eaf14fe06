"""Mix sources to target weights by repeating each document a random number of times.

A source that holds n documents and should hold t is repeated t / n times on
average. Each document draws its own count from a Poisson distribution with that
mean by inverting the distribution function at a number hashed from the seed and
the document, so a retried task draws the same counts, and no task needs to know
what another drew. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voucherlens.llm.common import packed
from voucherlens.operators.joins import broadcast_if_small
from voucherlens.session import stored

# The distribution function is tabulated from exp(-mean), which is zero for large
# means; those are drawn as a sum of parts with at most this mean.
LARGEST_MEAN = 400.0


def uniform(*parts: Column) -> Column:
    """A number in [0, 1) hashed from ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(2 ** 53))


def _cumulative(mean: Column) -> Column:
    """P(count <= k) for k = 0, 1, ... as far as a double can tell it from 1."""
    last = (mean + 12 * F.sqrt(mean) + 25).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(acc, k):
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(
            F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["sums"])


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None,
                     total: int | None = None, source_col: str = "source") -> DataFrame:
    """(source, mean, parts, sums): the mean repetitions per document of each source
    and the table to draw from.

    ``weights`` gives the share of each source in the mix, in any unit; a source
    it doesn't name gets none. Without it all sources weigh the same. The NULL
    source is a source like any other, named None. ``total`` is the expected
    number of rows in the mix, by default as many as there are documents."""
    counts = docs.groupBy(F.col(source_col).alias("source")).agg(F.count(F.lit(1)).alias("n"))
    counts = stored(counts, "source-counts")
    if weights is None:
        weighed = counts.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame(
            [(k, float(v)) for k, v in weights.items()], "name string, weight double")
        weighed = (counts.join(F.broadcast(given), F.col("source").eqNullSafe(F.col("name")), "left")
                   .select("source", "n", F.coalesce("weight", F.lit(0.0)).alias("weight")))
    rows, weight = weighed.agg(F.sum("n"), F.sum("weight")).first()
    goal = float(total if total is not None else rows or 0)
    mean = F.col("weight") / F.lit(weight or 1.0) * goal / F.col("n")
    return (weighed.select("source", mean.alias("mean"))
            .withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("mean") / LARGEST_MEAN)).cast("int"))
            .withColumn("sums", _cumulative(F.col("mean") / F.col("parts"))))


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None,
                total: int | None = None, seed: int = 42, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source",
                copy_col: str | None = None) -> DataFrame:
    """The documents repeated to the target weights, in a random global order.

    All columns are kept; ``copy_col`` adds the number of the copy, from 1, with
    underscores behind its name as long as the input has a column of that name. Equal
    rows draw equal counts. A document with a NULL id or text draws by what else
    it holds. An empty table gives an empty mix."""
    while copy_col and copy_col.lower() in map(str.lower, docs.columns):
        copy_col += "_"
    rates = repetition_rates(docs, weights, total, source_col)
    rates = broadcast_if_small(stored(rates, "source-rates"))
    rows = (packed(docs, id_col, text_col)
            .withColumn("of", F.col(f"row.`{source_col}`"))
            .join(rates, F.col("of").eqNullSafe(F.col("source"))))
    key = F.xxhash64(F.lit(seed), F.col("id"), F.col("text"))

    def draw(part):
        u = uniform(F.col("key"), part)
        return F.size(F.filter("sums", lambda s: s <= u))

    count = F.aggregate(F.sequence(F.lit(1), F.col("parts")), F.lit(0), lambda n, i: n + draw(i))
    copies = (rows.select("row", "sums", "parts", key.alias("key"))
              .select("row", "key", count.alias("count")).where(F.col("count") > 0)
              .select("row", "key", F.explode(F.sequence(F.lit(1), F.col("count"))).alias("copy"))
              .withColumn("place", F.xxhash64(F.lit(seed + 1), "key", "copy")))
    # Each copy goes to a random partition and to a random place within it.
    mixed = copies.repartition("place").sortWithinPartitions("place", "copy")
    out = [F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    return mixed.select(*out, *([F.col("copy").alias(copy_col)] if copy_col else []))
