"""Mixing sources to target weights: token budgets flow down a tree of domains, languages and sources.

Every node of the tree gets its share of its parent's budget by weight. A node that can't use its share,
because even repeated epochs of its documents hold fewer tokens, leaves the rest to its siblings; only what
all siblings together can't use reaches the siblings of their parent. A leaf then reads its documents in a
seeded order, epoch after epoch, until its budget is used up.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.storage import Scratch, small
from quarry.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
# Target shares of domains (documents by length) and languages; whatever isn't named weighs 1 / 20.
WEIGHTS = {"domain": {"short": 0.25, "article": 0.5, "long": 0.25},
           "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
MAX_EPOCHS = 4
_STEP_BITS, _STEPS, _KEY_BITS = 8, 3, 63


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.size(F.filter(F.split(text, r"\s+"), lambda w: w != "")), F.lit(0)).cast("long")


def length_domain(tokens: Column) -> Column:
    """Kind of document by its length: short, article or long."""
    return F.when(tokens < 200, "short").when(tokens < 2000, "article").otherwise("long")


def _share_out(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """Adds ``budget``: the parent's ``total`` split by weight, where no node gets more than its capacity.

    Nodes are filled in the order of capacity per weight. The level at which the rest share evenly is the
    highest that any of them sees.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "name")
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    remaining = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.max("level").over(Window.partitionBy(*parent))
    return (nodes.withColumn("level", (F.col("total") - before) / remaining)
            .withColumn("budget", F.least(F.col("capacity").cast("double"), F.greatest(level, F.lit(0.0)) * F.col("weight"))).drop("level"))


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float | None, max_epochs: int) -> DataFrame:
    """``leaves`` (one row per leaf: the levels and ``tokens``) with each one's ``budget`` in tokens.

    ``budget`` defaults to the tokens that there are.
    """
    total = leaves.agg(F.sum("tokens").alias("total")) if budget is None else None
    above: list[str] = []
    spread = leaves.withColumn("capacity", F.col("tokens") * max_epochs)
    spread = spread.crossJoin(F.broadcast(total)) if total is not None else spread.withColumn("total", F.lit(float(budget)))  # one row
    for level in levels:
        known = weights.get(level, {})
        weight = F.lit(1.0)
        if known:
            weight = F.coalesce(F.create_map(*[F.lit(x) for kv in known.items() for x in kv])[F.col(level)], F.lit(0.05))
        nodes = (spread.groupBy(*above, level).agg(F.sum("capacity").alias("capacity"), F.first("total").alias("total"))
                 .withColumn("weight", weight).withColumn("name", F.col(level)).where("weight > 0"))
        shared = _share_out(nodes, above).select(*above, level, F.col("budget").alias("total"))
        above.append(level)
        spread = spread.drop("total").join(shared, above)
    return spread.select(*levels, "tokens", F.floor("total").alias("budget"))


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], tokens: Column, weights: Mapping[str, Mapping[str, float]],
                budget: float | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """Select documents such that the tokens of each branch follow ``weights``.

    ``levels`` names the tree's levels from the root and says how to compute them from a row; ``tokens`` is
    a document's size; ``docs`` needs a doc_id. Returns the columns of ``docs`` and ``mix_epoch``: a document
    appears once for each epoch that selects it. An epoch that doesn't fit whole is cut where the running
    total in its seeded order would exceed the budget.

    A null level is a branch of its own, named ''. Documents without tokens are in no epoch. Documents with
    equal ids (or none) share their place in the order and are selected together. An empty table gives an
    empty result.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    names = [f"mix_{name}" for name in levels]
    weights = {f"mix_{name}": shares for name, shares in weights.items()}
    branch = {f"mix_{name}": F.coalesce(value.cast("string"), F.lit("")) for name, value in levels.items()}
    sizes = scratch.keep(docs.select(F.col("doc_id").alias("mix_id"), *[v.alias(k) for k, v in branch.items()], tokens.cast("long").alias("mix_tokens"))
                         .where("mix_tokens > 0"))
    leaves = scratch.keep(sizes.groupBy(*names).agg(F.sum("mix_tokens").alias("tokens")))
    plan = leaf_budgets(leaves, names, weights, budget, max_epochs)
    plan = scratch.keep(plan.withColumn("full_epochs", F.floor(F.col("budget") / F.col("tokens")).cast("int"))
                        .withColumn("rest", F.col("budget") - F.col("full_epochs") * F.col("tokens"))
                        .withColumn("cut", F.lit(0).cast("long")))

    def place(doc_id: str, epoch: str = "full_epochs") -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(epoch), F.col(doc_id)), 64 - _KEY_BITS)

    # Narrow down where the last epoch is cut: count tokens by leading bits of the place, then look inside
    # the range that holds the cut. No step handles more than 2**_STEP_BITS rows of a leaf at once.
    for step in range(1, _STEPS + 1):
        width = 1 << (_KEY_BITS - step * _STEP_BITS)
        inside = (sizes.join(small(plan), names).withColumn("place", place("mix_id"))
                  .where((F.col("place") >= F.col("cut")) & (F.col("place") - F.col("cut") < (width << _STEP_BITS) - 1 + 1 * (step > 1))))
        ranges = scratch.keep(inside.groupBy(*names, F.floor(F.col("place") / F.lit(width)).cast("long").alias("range")).agg(F.sum("mix_tokens").alias("held")))
        plan = _narrowed(plan, ranges.withColumn("from", F.col("range") * F.lit(width)), names, scratch)
    last = (sizes.join(small(plan), names).withColumn("from", place("mix_id"))
            .where((F.col("from") >= F.col("cut")) & (F.col("from") - F.col("cut") < (1 << (_KEY_BITS - _STEPS * _STEP_BITS)))))
    plan = _narrowed(plan, last.groupBy(*names, "from").agg(F.sum("mix_tokens").alias("held")), names, scratch)

    last = scratch.keep(plan.select(*names, F.col("full_epochs").alias("mix_full"), F.col("cut").alias("mix_cut")))
    chosen = docs.withColumns({**branch, "mix_tokens": tokens.cast("long")}).where("mix_tokens > 0").join(small(last), names)
    epochs = F.col("mix_full") + F.when(place("doc_id", "mix_full") < F.col("mix_cut"), 1).otherwise(0)
    return chosen.where(epochs > 0).select(*docs.columns, F.explode(F.sequence(F.lit(0), epochs - 1)).alias("mix_epoch"))


def _narrowed(plan: DataFrame, ranges: DataFrame, names: Sequence[str], scratch: Scratch) -> DataFrame:
    """Moves each leaf's ``cut`` to the start of the first of its ranges that doesn't fit into ``rest``."""
    upto = F.sum("held").over(Window.partitionBy(*names).orderBy("from"))
    running = ranges.select(*names, "from", "held").withColumn("upto", upto).join(small(plan), names)
    over = running.where("upto > rest").groupBy(*names).agg(F.min(F.struct("from", F.col("upto") - F.col("held"))).alias("x"))
    over = over.select(*names, F.col("x.from").alias("to"), F.col("x.col2").alias("used"))
    return scratch.keep(plan.join(over, names, "left").select(
        *names, "tokens", "budget", "full_epochs", (F.col("rest") - F.coalesce("used", F.lit(0))).alias("rest"), F.coalesce("to", "cut").alias("cut")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of all documents: doc_id, epoch and branch of every selected copy."""
    docs = read_table(spark, tables_dir, "documents")
    n = word_count(F.col("text"))
    sized = Scratch(spark, "document-sizes").keep(docs.select("doc_id", "lang", "source", n.alias("n_tokens")))
    sized = sized.withColumn("domain", length_domain(F.col("n_tokens")))
    mixed = mix_sources(sized, {name: F.col(name) for name in LEVELS}, F.col("n_tokens"), WEIGHTS)
    return mixed.select("doc_id", F.col("mix_epoch").alias("epoch"), *LEVELS, "n_tokens")
