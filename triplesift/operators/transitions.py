"""Transition matrices for the random walk between triples and entities.

Let ``m`` be the number of copies of a triple, ``c`` the number of its positions that contain a
given entity, and the entity's degree the sum of ``m * c`` over all triples:

* ``W[triple, entity] = c / 3``
* ``F[entity, triple] = m * c / degree``
* ``P = F W`` is the entity-to-entity transition matrix.

All three are row-stochastic: each row sums to 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplesift.functions.terms import SPO
from triplesift.operators.triples import term_roles
from triplesift.plans.sizing import fits_broadcast, num_partitions_for_rows
from triplesift.plans.skew import HotKeys, lookup

# Probability that a step from an entity returns to it through the same triple position.
SELF_LOOP_PROBABILITY = 1 / len(SPO)


def build_incidence(triples: DataFrame, entities: DataFrame) -> DataFrame:
    """Join the triple and entity dictionaries into one row per triple and distinct entity in it.

    The columns are ``triple_id``, ``entity_id``, ``positions``, ``copies`` and ``degree``. Both
    matrices are projections of these rows, so one join builds them both.
    """
    positions = sum(F.col(f"is_{position}").cast("int") for position in SPO).alias(
        "positions"
    )
    terms = term_roles(triples, keep=["triple_id", "copies"])
    terms = terms.select("triple_id", "copies", "term", positions)
    entities = entities.select("term", "entity_id", "degree")
    if not fits_broadcast(entities):
        # Hashes are much smaller than terms, so use them as the join key unless any collide.
        hashed = F.xxhash64("term")
        if entities.groupBy(hashed).count().filter("count > 1").isEmpty():
            terms = terms.withColumn("term", hashed)
            entities = entities.withColumn("term", hashed)
    joined = lookup(
        terms, entities, "term", hot=HotKeys.from_counts(entities, "term", "degree")
    )
    return joined.select("triple_id", "entity_id", "positions", "copies", "degree")


def triple_to_entity(incidences: DataFrame) -> DataFrame:
    """Return the cells of the triple-to-entity transition matrix ``W``."""
    probability = F.col("positions") / len(SPO)
    return incidences.select("triple_id", "entity_id", probability).toDF(
        "i", "j", "val"
    )


def entity_to_triple(incidences: DataFrame) -> DataFrame:
    """Return the cells of the entity-to-triple transition matrix ``F``."""
    probability = F.col("copies") * F.col("positions") / F.col("degree")
    return incidences.select("entity_id", "triple_id", probability).toDF(
        "i", "j", "val"
    )


def entity_paths(
    f: DataFrame, w: DataFrame, self_loop_prob: float = 0.0, n_cells: int | None = None
) -> DataFrame:
    """Return one ``(i, j, val)`` row per entity -> triple -> entity path.

    The rows sum to ``P``, minus ``self_loop_prob`` on its diagonal. A triple has at most three
    cells in each matrix, so the join cannot be skewed and yields at most nine rows per triple.

    Cells compress so well that partitions sized in bytes would hold many millions of paths. They
    are sized by ``n_cells`` instead, the number of cells in ``f``, which is counted if not given.
    """
    inbound = f.select("i", F.col("j").alias("triple_id"), F.col("val").alias("into"))
    outbound = w.select(
        F.col("i").alias("triple_id"), "j", F.col("val").alias("onward")
    )
    out_prob = F.col("onward") - F.when(
        F.col("i") == F.col("j"), self_loop_prob
    ).otherwise(0.0)
    n_partitions = num_partitions_for_rows(
        f.sparkSession, f.count() if n_cells is None else n_cells
    )
    if n_partitions > f.sparkSession.sparkContext.defaultParallelism:
        inbound = inbound.repartition(n_partitions, "triple_id")
        outbound = outbound.repartition(n_partitions, "triple_id")
    paths = inbound.join(outbound, "triple_id").filter(out_prob != 0)
    return paths.select("i", "j", (F.col("into") * out_prob).alias("val"))


def weighted_triples(f: DataFrame, w: DataFrame) -> DataFrame:
    """Return the paths between positions as one row per triple: three entity ids and their weights.

    The rarest entity that also occurs in other triples comes first, which co-locates a subject's
    triples. An entity in several positions gets its full ``val`` on one and zero on the rest, so
    only such cells of ``W`` need to be shuffled. The last column is the ``triple_id``.
    """
    zero_padding = F.array_repeat(
        F.lit(0.0), F.rint(F.col("val") * len(SPO)).cast("int") - 1
    )
    positions = f.select("j", "i", F.col("val") / len(SPO)).toDF(
        "triple_id", "id", "val"
    )
    positions = positions.union(w.select("i", "j", F.explode(zero_padding)))
    is_leaf_or_padding = F.col("val").isin(0.0, 1 / len(SPO))
    window = Window.partitionBy("triple_id").orderBy(
        is_leaf_or_padding, F.desc("val"), "id"
    )
    fields = (
        F.lead(name, offset).over(window).alias(f"{name}_{offset}")
        for name in ("id", "val")
        for offset in range(len(SPO))
    )
    return positions.select(*fields, "triple_id").dropna()


def decode_matrices(
    triples: DataFrame, entities: DataFrame, w: DataFrame, f: DataFrame
) -> DataFrame:
    """Both matrices in words: ``(s, p, o, term, triple_id, entity_id, w, f)``."""
    hot_keys = HotKeys.from_counts(entities, "entity_id", "degree")
    terms = entities.select("entity_id", "term")
    decoded_f = lookup(
        f.toDF("entity_id", "triple_id", "f"), terms, "entity_id", hot=hot_keys
    )
    # Join on triple_id alone so both joins share one shuffle. A triple has at most three cells.
    cells = triples.join(w.toDF("triple_id", "target", "w"), "triple_id").join(
        decoded_f, "triple_id"
    )
    matched = cells.filter(
        F.col("target").between(F.col("entity_id"), F.col("entity_id"))
    )
    return matched.select(*SPO, "term", "triple_id", "entity_id", "w", "f")
