"""An integer-encoded RDF graph for random-walk ranking."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplesift.functions.numeric import exceeds_mean
from triplesift.functions.terms import SPO
from triplesift.operators.block_walk import open_walk
from triplesift.operators.sparse import sum_duplicate_cells
from triplesift.operators.term_index import TermIndex
from triplesift.operators.transitions import SELF_LOOP_PROBABILITY
from triplesift.operators.triples import copies_column, term_degrees
from triplesift.operators.walk import Network
from triplesift.plans.lineage import checkpoint, counted, materialize
from triplesift.plans.skew import HotKeys, lookup, lookup_columns

IDS = ("s_id", "p_id", "o_id")
# The six directed edges between the positions of a triple.
_WAYS = tuple(permutations(IDS, 2))


def count_encoded_triples(rows: DataFrame) -> DataFrame:
    """Return each distinct ``(s_id, p_id, o_id)`` with its occurrence count as ``copies``."""
    return rows.groupBy(*IDS).agg(F.sum(copies_column(rows)).alias("copies"))


@dataclass(frozen=True)
class Graph:
    """An encoded graph of ``triples`` ``(s_id, p_id, o_id, copies)`` and ``entities`` ``(id, degree)``."""

    index: TermIndex
    triples: DataFrame
    entities: DataFrame
    n_triples: int
    n_entities: int
    hubs: HotKeys

    @classmethod
    def of(cls, triples: DataFrame, *, distinct: bool = False) -> Graph:
        """Encode ``(s, p, o)`` rows. A repeated triple gains weight unless ``distinct`` is set."""
        index = TermIndex.of(triples, SPO)
        encoded, n_triples = counted(
            checkpoint, count_encoded_triples(index.encode(triples, SPO))
        )
        entities = index.terms.select("id", "degree")
        if distinct:
            # The index degrees already count every row, so just subtract the duplicates.
            duplicates = encoded.withColumn(
                "copies", 1 - F.zeroifnull("copies")
            ).filter("copies != 0")
            degrees = entities.union(term_degrees(duplicates, IDS)).groupBy("id")
            entities = checkpoint(degrees.agg(F.sum("degree").alias("degree")))
            encoded = encoded.withColumn("copies", F.lit(1))
        hubs = HotKeys.from_counts(entities, "id", "degree")
        return cls(index, encoded, entities, n_triples, index.size, hubs)

    @classmethod
    def of_encoded(cls, index: TermIndex, encoded: DataFrame) -> Graph:
        """Build a graph from distinct encoded triples, such as a subset of another graph."""
        encoded, n_triples = counted(checkpoint, encoded.select(*IDS, "copies"))
        degrees = term_degrees(encoded, IDS).withColumnRenamed("term", "id")
        entities, n_entities = counted(checkpoint, degrees)
        hubs = HotKeys.from_counts(entities, "id", "degree")
        return cls(index, encoded, entities, n_triples, n_entities, hubs)

    def network(self) -> Network:
        """Build the network for the walk: from an entity, via a triple containing it, to one of its terms."""
        edges = F.stack(F.lit(len(_WAYS)), *chain.from_iterable(_WAYS)).alias("i", "j")
        out_weight = (F.col("degree") * float(len(IDS))).alias("out_weight")
        return Network(
            nodes=self.entities.select("id", out_weight),
            links=self.triples.select(
                edges, F.col("copies").cast("double").alias("val")
            ),
            n_nodes=self.n_entities,
            n_links=len(_WAYS) * self.n_triples,
            hubs=self.hubs,
            stay=SELF_LOOP_PROBABILITY,
            triples=self.triples.select(*IDS, "copies"),
            source=self.triples,
        )

    def entity_transitions(self) -> DataFrame:
        """Return the one-step transition ``probability`` from ``from_term`` to ``to_term``."""
        network = self.network()
        weights = sum_duplicate_cells(network.all_links())
        edges = lookup(
            weights, network.nodes.withColumnRenamed("id", "i"), "i", hot=self.hubs
        )
        probability = (F.col("val") / F.col("out_weight")).alias("probability")
        decoded = self.index.decode_columns(edges, i="from_term", j="to_term")
        return decoded.select("from_term", "to_term", probability)

    def score_triples(
        self, entity_scores: DataFrame, wanted: Column | str = "true"
    ) -> DataFrame:
        """Propagate ``(id, score)`` entity scores to triples and return those matching ``wanted``."""
        network = self.network()
        if not network.fits_broadcast():
            with open_walk(network) as walk:
                rows = walk.intakes(entity_scores).filter(wanted)
                return walk.lasting(
                    rows.withColumn("copies", F.col("copies").cast("long"))
                )
        scored = entity_scores.join(self.entities, "id")
        shares = materialize(
            scored.select("id", (F.col("score") / F.col("degree")).alias("share"))
        )
        rows = lookup_columns(self.triples, shares, IDS, hot=self.hubs)
        triple_score = F.col("copies") * sum(F.col(f"{name}_share") for name in IDS)
        return rows.select(*IDS, "copies", triple_score.alias("score")).filter(wanted)

    def high_triples(self, entity_scores: DataFrame) -> DataFrame:
        """Return the triples that score above the mean triple score."""
        # Triple and entity scores have the same total, so the mean needs no scan of the triples.
        mean = entity_scores.agg(F.sum("score") / max(self.n_triples, 1)).scalar()
        return self.score_triples(entity_scores, exceeds_mean(F.col("score"), mean))

    def decode_triples(self, encoded: DataFrame) -> DataFrame:
        """Replace the three id columns with the decoded ``s``, ``p`` and ``o`` terms."""
        other_columns = [name for name in encoded.columns if name not in IDS]
        return self.index.decode_columns(encoded, **dict(zip(IDS, SPO))).select(
            *SPO, *other_columns
        )
