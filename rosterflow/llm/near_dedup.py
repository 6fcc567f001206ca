"""Grouping near copies by bottom-k MinHash sketches.

A document's sketch is the k least values of its shingles under one hash function. Documents with equal sets are folded
into one first. Then:

1. Inverted lists of the retained values give the overlaps. Similar documents share most of their sketches, so it is
   enough to list each document under its rarest values, which keeps boilerplate out of the lists.
2. Each member of a list is compared with the list's most typical member: the sketch of their union estimates the
   similarity, and the exact Jaccard similarity of the full sets decides. A family of any size costs comparisons in
   proportion to that size.
3. A list whose members are not all connected by then may still hide a link between two of them. Its documents are
   listed again under the rarest values of their full sets. There the bounds on an overlap are exact and rule out near
   misses without forming their pairs. What remains is estimated and verified as before.

No list or candidate is dropped for its size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.arrays import mix64
from rosterflow.llm.columns import with_struct_fields
from rosterflow.llm.corpus import Corpus
from rosterflow.llm.repeats import occurrences, find_shared_occurrences
from rosterflow.llm.shingles import PARITY_WORDS, bottom_k_sketch, shingle_set
from rosterflow.llm.texts import text_workspace
from rosterflow.operators.components import connected_components
from rosterflow.operators.skew import lookup_join
from rosterflow.scratch import SaveFn, materialize

# A longer list is dealt out over several tasks.
_LIST_SHARE = 1000
_SKETCH_BATCH_SIZE = 1000


@dataclass(frozen=True)
class SimilarityConfig:
    """When two documents are near copies, and how sure the sketches must be to find them.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of ``percent`` per
    cent or more. Sketches of ``sketch_size`` values overlook such a pair with at most ``miss_probability``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_probability: float = 1e-9

    def __post_init__(self):
        if min(self.shingle_words, self.sketch_size) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles and sketches need a size, and the similarity must be 1 to 100 per cent"
            )
        if self.most_unshared >= self.sketch_size:
            raise ValueError(
                "the sketch is too small for this similarity and miss probability"
            )

    @cached_property
    def most_unshared(self) -> int:
        """How many values of a linked pair's union sketch may belong to only one of the two: a binomial quantile."""
        size = self.sketch_size
        shared = self.percent / 100
        tail = 0.0
        for count in range(size if shared < 1 else 0, 0, -1):
            ways = math.log(math.comb(size, count))
            tail += math.exp(
                ways + count * math.log(1 - shared) + (size - count) * math.log(shared)
            )
            if tail > self.miss_probability:
                return count
        return 0

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Whether sets of these sizes with this overlap are similar enough."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def is_met_by_sketch(self, overlap: Column, size: Column) -> Column:
        """Whether a set of ``size`` whose sketch shares ``overlap`` values with another's may be linked to that one."""
        unshared = F.least(size, F.lit(self.sketch_size)) - overlap
        return (unshared <= self.most_unshared) & (
            unshared * self.percent <= size * (100 - self.percent)
        )


def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Put documents that chains of near copies connect into one group.

    Words are separated by ASCII white space, with A to Z in lower case. A text with fewer words than a shingle is one
    shingle. A null or empty text has none and is linked with nothing; a text of any length is read whole.

    Each row gets ``n_shingles``, ``component_id`` (the least ``doc_id`` of its group, null if it has none) and
    ``kept``, which holds for the group's first document. Input columns with these names are replaced, and all others
    pass through. Repeated rows are one document and get the same result. Null and tied ids are ordered as ``Corpus``
    says. An empty table gives no rows.
    """
    corpus = Corpus.of(docs)
    return corpus.attach(_find_duplicate_groups(corpus, similarity))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """One row, with all its columns unchanged, for each group of ``group_near_duplicates``: its first document."""
    corpus = Corpus.of(docs)
    # The copies are the shorter list. Written down, its size is known, and a broadcast can spare the texts a shuffle.
    copies = materialize(
        _find_duplicate_groups(corpus, similarity).where("NOT kept").select("serial")
    )
    return corpus.one_row_each().attach(copies, "left_anti")


def _find_duplicate_groups(corpus: Corpus, similarity: SimilarityConfig) -> DataFrame:
    with text_workspace(corpus.rows.sparkSession) as save:
        sketch = bottom_k_sketch(
            "text", similarity.shingle_words, similarity.sketch_size
        )
        sketches = save(
            with_struct_fields(corpus.select("doc_id", "text"), sketch).drop("text")
        )
        equal_sets = sketches.where("n_shingles > 0").groupBy("digest", "n_shingles")
        originals = equal_sets.agg(
            F.min("serial").alias("serial"), F.first("values").alias("values")
        )

        suspects = save(
            _find_candidate_documents(
                originals, sketches.count() * similarity.sketch_size, similarity
            )
        )
        texts = corpus.select("text").join(
            suspects.select("serial"), "serial", "left_semi"
        )
        sets = save(
            with_struct_fields(
                texts, shingle_set("text", similarity.shingle_words)
            ).drop("text")
        )
        return materialize(
            _propagate_component_labels(
                sketches, _cluster_candidates(suspects, sets, similarity, save), save
            )
        )


def _propagate_component_labels(
    sketches: DataFrame, components: DataFrame, save: SaveFn
) -> DataFrame:
    """Hand each distinct set's component on to all documents with that set."""
    documents = sketches.drop("values").where("n_shingles > 0")
    firsts = documents.groupBy("digest").agg(
        F.min("serial").alias("serial"), F.min("doc_id").alias("doc_id")
    )
    members = save(_with_components(firsts, components))
    heads = members.groupBy("component").agg(
        F.min("serial").alias("head"), F.min("doc_id").alias("component_id")
    )
    labels = lookup_join(members, heads, ["component"]).select(
        "digest", "head", "component_id"
    )
    labelled = lookup_join(documents, labels, ["digest"]).withColumn(
        "kept", F.col("serial") == F.col("head")
    )
    wordless = sketches.where("n_shingles = 0").select(
        "serial", "n_shingles", "doc_id", F.lit(True)
    )
    return labelled.select("serial", "n_shingles", "component_id", "kept").union(
        wordless
    )


def _iter_sketch_occurrences(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Each value of each sketch, as an occurrence that is as long as its whole set."""
    for start in range(0, len(batch), _SKETCH_BATCH_SIZE):
        rows = batch.slice(start, _SKETCH_BATCH_SIZE)
        values, counts = (
            rows["values"].flatten().to_numpy(),
            rows["values"].value_lengths().to_numpy(),
        )
        serials, sizes = (
            rows[name].to_numpy().repeat(counts) for name in ("serial", "n_shingles")
        )
        yield occurrences(mix64(values), values, serials, 0, sizes)


def _find_candidate_documents(
    sketches: DataFrame, expected: int, similarity: SimilarityConfig
) -> DataFrame:
    """The documents of whose sketches other documents hold enough, with the ``values`` that others hold."""
    shared = find_shared_occurrences(
        sketches.sortWithinPartitions("serial"), _iter_sketch_occurrences, expected
    )
    found = shared.selectExpr(
        "serial", "shared[0].length AS n_shingles", "shared.key AS `values`"
    )
    return found.where(
        similarity.is_met_by_sketch(F.size("values"), F.col("n_shingles"))
    )


def _cluster_candidates(
    suspects: DataFrame, sets: DataFrame, similarity: SimilarityConfig, save: SaveFn
) -> DataFrame:
    reach, size = F.col("reach"), F.col("n_shingles")
    entries = save(
        _build_inverted_index(suspects).where(similarity.is_met_by_sketch(reach, size))
    )
    links = save(
        _verify_pairs(save(_pair_with_representatives(entries)), sets, similarity)
    )
    components = connected_components(links)

    doubtful = sets.join(
        _find_unresolved_list_members(entries, components), "serial", "left_semi"
    )
    doubtful = save(_with_components(doubtful, components))
    if doubtful.isEmpty():
        return components
    entries = (
        _build_inverted_index(doubtful)
        .where(similarity.is_met(reach, size, reach))
        .drop("typicality")
    )
    entries = save(
        entries.join(doubtful.select("serial", "component", "parity"), "serial")
    )
    more_links = save(
        _verify_pairs(
            save(_find_cross_component_pairs(entries, similarity, save)),
            sets,
            similarity,
        )
    )
    return (
        components
        if more_links.isEmpty()
        else connected_components(links.union(more_links))
    )


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "serial"), "serial", "left")
    return joined.withColumn("component", F.coalesce("component", "serial"))


def _build_inverted_index(rows: DataFrame) -> DataFrame:
    """One entry for each of a document's ``values`` that another document has too.

    ``reach`` counts the document's values that are at least as common. It bounds the overlap with any document with
    which this value is the rarest shared one. ``typicality`` is high for a document made of common values.
    """
    entries = rows.select("serial", "n_shingles", F.explode("values").alias("value"))
    counted = lookup_join(
        entries, entries.groupBy("value").count().where("count > 1"), ["value"]
    )
    commonest_first = Window.partitionBy("serial").orderBy(F.desc("count"), "value")
    whole_document = commonest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counted.select(
        *entries.columns,
        F.row_number().over(commonest_first).cast("bigint").alias("reach"),
        F.sum("count").over(whole_document).alias("typicality"),
    )


def _pair_with_representatives(entries: DataFrame) -> DataFrame:
    merit = F.struct("typicality", -F.col("n_shingles"), F.bitwise_not("serial"))
    leaders = entries.groupBy("value").agg(F.max_by("serial", merit).alias("other"))
    pairs = lookup_join(
        entries.select("value", F.col("serial").alias("node")), leaders, ["value"]
    )
    return pairs.where("node != other").select("node", "other").distinct()


def _find_unresolved_list_members(
    entries: DataFrame, components: DataFrame
) -> DataFrame:
    """The documents in lists that span several components. In a list of two, the only pair has been compared."""
    is_open = (F.min("component") < F.max("component")) & (F.count("*") > 2)
    lists = (
        _with_components(entries, components)
        .groupBy("value")
        .agg(is_open.alias("is_open"))
        .where("is_open")
    )
    return (
        lookup_join(entries.select("serial", "value"), lists, ["value"])
        .select("serial")
        .distinct()
    )


def _find_cross_component_pairs(
    entries: DataFrame, similarity: SimilarityConfig, save: SaveFn
) -> DataFrame:
    """The pairs from different components that share a list and that no exact bound on their overlap rules out.

    Members of a list's largest component stand on one side of the join only, so they never meet each other.
    """
    parts = entries.groupBy("value", "component").agg(
        F.count("*").alias("count"), F.min("n_shingles").alias("least")
    )
    lists = parts.groupBy("value").agg(
        F.count("*").alias("components"),
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.min("least").alias("least"),
        F.ceil(F.sum("count") / _LIST_SHARE).alias("shares"),
    )
    members = lookup_join(entries, lists.where("components > 1"), ["value"])
    members = save(
        members.where(
            similarity.is_met(F.col("reach"), F.col("n_shingles"), F.col("least"))
        )
    )
    every_share = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    left = (
        members.where("component != largest")
        .withColumn("share", every_share)
        .alias("a")
    )
    right = members.withColumn("share", F.pmod(F.xxhash64("serial"), "shares")).alias(
        "b"
    )

    sizes = F.col("a.n_shingles"), F.col("b.n_shingles")
    flipped = sum(
        F.bit_count(F.col("a.parity")[at].bitwiseXOR(F.col("b.parity")[at]))
        for at in range(PARITY_WORDS)
    )
    pairs = left.join(right, ["value", "share"]).where(
        F.expr("b.component = b.largest OR a.component < b.component")
        & similarity.is_met(F.least("a.reach", "b.reach"), *sizes)
        & similarity.is_met((sum(sizes) - flipped) / 2, *sizes)
    )
    return pairs.select(
        F.col("a.serial").alias("node"), F.col("b.serial").alias("other")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """The pairs that pass the estimate from their union's sketch, and then the exact comparison."""
    own = F.col("values")
    size = similarity.sketch_size
    sketch = F.slice(own, 1, size)
    rows = lookup_join(
        pairs, sets.select("serial", sketch).toDF("other", "other_sketch"), ["other"]
    )
    rows = lookup_join(
        rows, sets.select("serial", own).toDF("node", "values"), ["node"], probe=pairs
    )
    union_sketch = F.slice(F.sort_array(F.array_union(sketch, "other_sketch")), 1, size)
    unshared = F.size(
        F.array_except(union_sketch, F.array_intersect(sketch, "other_sketch"))
    )
    rows = rows.where(unshared <= similarity.most_unshared).drop("other_sketch")

    rows = lookup_join(
        rows,
        sets.select("serial", own).toDF("other", "other_values"),
        ["other"],
        probe=pairs,
    )
    counts = (
        F.size(values).cast("bigint")
        for values in (F.array_intersect(own, "other_values"), own, "other_values")
    )
    return rows.where(similarity.is_met(*counts)).select("node", "other")
