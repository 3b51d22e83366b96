"""Mix sources to target weights by hierarchical budgeting.

A token budget flows down a tree, by default domain, language, source.  Each
node shares its budget among its children by weight.  A child that cannot use
its share, because its documents are too few even when repeated, is filled up
and its siblings divide what is left; only what a whole family cannot use goes
back to the level above.  A leaf then takes a prefix of its documents' tokens
from seeded epochs: every epoch is its own random order, all earlier epochs are
taken whole and the last one up to the document nearest to the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geopulse.llm.common import checkpointed
from geopulse.operators.joins import bounded_broadcast
from geopulse.session import table_path

LEVELS = ("domain", "lang", "source")
# Weight of a node by its path; a node that isn't listed has weight 1.
WEIGHTS = {
    "long": 3.0, "medium": 5.0, "short": 2.0,
    **{f"{domain}/{lang}": weight for domain in ("long", "medium", "short")
       for lang, weight in (("en", 5.0), ("de", 2.0), ("fr", 2.0), ("es", 1.5))},
}
# How often a document may be taken in all.
MAX_EPOCHS = 4
SEED = 17
# Each leaf's order is cut into this many slices to find where its prefix ends.
_SLICE_BITS = 14


def token_estimate(text: Column) -> Column:
    """Tokens of a text by the usual measure of four bytes each; null and empty texts have none."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long")


def length_domain(text: Column) -> Column:
    """Domain of a text by its form: ``long``, ``medium`` or ``short``."""
    n = F.length(F.coalesce(text, F.lit("")))
    return F.when(n >= 8_000, "long").when(n >= 1_000, "medium").otherwise("short")


def _share(nodes: DataFrame, depth: int) -> DataFrame:
    """Give each node of one level its ``budget`` out of ``parent_budget``.

    In order of capacity per weight, a node is full if even the share that is
    left for it exceeds its capacity.  The others divide the rest by weight.
    """
    family = Window.partitionBy(*[f"p{i}" for i in range(depth)], F.lit(0))
    order = family.orderBy(F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).asc_nulls_last(),
                           f"p{depth}")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("parent_budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    full = F.col("capacity") * F.sum("weight").over(after) <= left * F.col("weight")
    marked = nodes.withColumn("full", full)
    rest = F.col("parent_budget") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(family)
    weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    return marked.withColumn("budget", F.when(F.col("full"), F.col("capacity"))
                             .when(weight > 0, F.greatest(rest, F.lit(0.0)) * F.col("weight") / weight).otherwise(0.0))


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[str, float], budget: float | None = None,
                 max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Budget of each leaf ``(p0 ... , tokens)``; by default the tree as a whole gets all its tokens once."""
    keys = [f"p{i}" for i in range(depth)]
    total = F.lit(float(budget)) if budget is not None else F.col("all_tokens").cast("double")
    known = F.create_map(*[F.lit(x) for path, w in weights.items() for x in (path, float(w))]) if weights else None
    parents = leaves.agg(F.sum("tokens").alias("all_tokens")).select(total.alias("parent_budget"))
    for i in range(depth):
        path = F.concat_ws("/", *keys[:i + 1])
        weight = F.coalesce(known[path], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = leaves.groupBy(*keys[:i + 1]).agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        # The root is one row; below it, each node meets its parent.
        nodes = nodes.join(parents, keys[:i]) if i else nodes.join(F.broadcast(parents))
        parents = _share(nodes.withColumn("weight", weight), i).select(*keys[:i + 1], F.col("budget").alias("parent_budget"))
    return leaves.join(parents.withColumnRenamed("parent_budget", "budget"), keys)


def mix(docs: DataFrame, levels: list[Column], weights: dict[str, float] = WEIGHTS, budget: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """Choose documents so that the tree's nodes meet their weights.

    ``levels`` are the tree's columns from the top; a null counts as a value of
    its own, the empty name.  Returns ``row`` (the whole input row),
    ``n_tokens``, ``epoch`` (from 0) and ``leaf``, one row for each time that a
    document is taken.  Rows with the same ``doc_id`` in a leaf are taken
    together.  Texts without tokens cost nothing and come with the leaf's
    whole epochs.  An empty table gives an empty mixture.
    """
    keys = [f"p{i}" for i in range(len(levels))]
    named = [F.coalesce(c.cast("string"), F.lit("")).alias(k) for c, k in zip(levels, keys)]
    sized = docs.select(F.struct("*").alias("row"), *named, docs["doc_id"].alias("id"), token_estimate(docs["text"]).alias("n"))
    leaves = checkpointed(sized.groupBy(*keys).agg(F.sum("n").alias("tokens")))
    shares = leaf_budgets(leaves, len(keys), weights, budget, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(1).cast("int")
    shares = checkpointed(shares.withColumn("epochs", F.least(epochs, F.lit(max_epochs)))
                          .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")))
    placed = sized.join(bounded_broadcast(shares.select(*keys, "epochs", "rest")), keys).withColumn(
        "place", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "id"), 1))
    ends = bounded_broadcast(checkpointed(_prefix_ends(placed.where("rest > 0").drop("row"), keys)))
    taken = F.col("epochs") + F.when(F.col("place") <= F.col("last_place"), 1).otherwise(0)
    return (placed.join(ends, keys, "left").withColumn("taken", taken).where("taken > 0")
            .select("row", F.col("n").alias("n_tokens"), F.explode(F.sequence(F.lit(0), F.col("taken") - 1)).alias("epoch"),
                    F.struct(*keys).alias("leaf")))


def _prefix_ends(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Where each leaf's prefix ends: the running token sum comes as near to ``rest`` as whole documents allow.

    The document that crosses the budget is taken if at least half of it fits.

    Sums over slices of the order find the slice where the budget ends; only
    that slice's rows are then ordered, so no task sees a whole leaf.
    """
    slice_no = F.shiftright("place", 63 - _SLICE_BITS)
    sums = rows.groupBy(*keys, slice_no.alias("slice_no")).agg(F.sum("n").alias("tokens"), F.first("rest").alias("rest"),
                                                                F.max("place").alias("top"))
    running = Window.partitionBy(*keys).orderBy("slice_no")
    sums = checkpointed(sums.withColumn("through", F.sum("tokens").over(running)))
    whole = sums.where("through <= rest").groupBy(*keys).agg(F.max("top").alias("last_place"))
    split = sums.where("through > rest and through - tokens <= rest").select(
        *keys, "slice_no", (F.col("through") - F.col("tokens")).alias("before"))
    inside = Window.partitionBy(*keys).orderBy("place")
    part = (rows.withColumn("slice_no", slice_no).join(bounded_broadcast(split), [*keys, "slice_no"])
            .withColumn("through", F.col("before") + F.sum("n").over(inside)).where("through - n / 2 <= rest")
            .groupBy(*keys).agg(F.max("place").alias("last_place")))
    return whole.unionByName(part).groupBy(*keys).agg(F.max("last_place").alias("last_place"))


def mix_documents(docs: DataFrame) -> DataFrame:
    """The default mixture of ``docs``; a document stands in it as often as it is taken, columns unchanged."""
    return mix(docs, [length_domain(docs["text"]), docs["lang"], docs["source"]]).select("row.*")


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The default mixture of all documents: which are taken, from which leaf and in which epochs."""
    docs = spark.read.parquet(table_path(root, "documents"))
    mixed = mix(docs, [length_domain(docs["text"]), docs["lang"], docs["source"]])
    return mixed.select("row.doc_id", *[F.col(f"leaf.p{i}").alias(name) for i, name in enumerate(LEVELS)], "epoch", "n_tokens")
