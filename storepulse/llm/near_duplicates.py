"""Near-duplicate document clustering using circulant MinHash LSH and exact Jaccard similarity.

No step generates all pairs within a bucket, so the cost of a duplicate cluster is linear in its size:

1. Documents with identical shingle sets are deduplicated to a single representative.
2. Each bucket member is compared only with the bucket's pivot, the member with the most collisions across all bands.
3. A bucket is resolved if its non-pivot members now belong to one component. Members of unresolved buckets go through
   a prefix filter (Xiao, Wang, Lin and Yu, 2008), which finds every similar pair that spans different components.

Tables with one row per bucket or shingle can have more rows than there are documents, and building a broadcast takes
several times the table's size in driver memory. They are joined without a hint, so the session's threshold applies.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    struct,
)

from storepulse.llm.frames import join_side, exclude_documents
from storepulse.llm.minhash import CirculantMinHash, shingle_sets
from storepulse.llm.texts import text_bytes
from storepulse.operators.graphs import connected_components
from storepulse.storage.scratch import ScratchTable, save

DIGEST_COLUMNS = ["digest_high", "digest_low"]


def _canonicalise_pairs(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    return pairs.select(
        least(left_col, right_col).alias("a"), greatest(left_col, right_col).alias("b")
    ).distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, width: int, percent: int
) -> ScratchTable:
    """Return the pairs ``(a, b)`` that meet the Jaccard threshold, comparing actual words rather than hashes."""

    def build_shingles(text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))

    def is_similar(text_a: pa.Scalar, text_b: pa.Scalar) -> bool:
        shingles_a = build_shingles(text_a.as_py())
        shingles_b = build_shingles(text_b.as_py())
        overlap = len(shingles_a & shingles_b)
        return overlap > 0 and 100 * overlap >= percent * (
            len(shingles_a) + len(shingles_b) - overlap
        )

    def filter_similar_pairs(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = pa.array(
                map(is_similar, batch["text_a"], batch["text_b"]), pa.bool_()
            )
            yield batch.select(["a", "b"]).filter(mask)

    for side in "ab":
        pairs = pairs.join(
            texts.select(col("doc_id").alias(side), text_bytes().alias(f"text_{side}")),
            side,
        )
    return save(pairs.mapInArrow(filter_similar_pairs, "a long, b long"), "links")


def _find_components(edges: DataFrame) -> ScratchTable:
    """Map each ``doc_id`` in ``edges`` to its component's smallest id (``component_id``) and size (``members``)."""
    labels = save(connected_components(edges), "labels").rows
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), count("*").alias("members")
    )
    nodes = labels.join(join_side(save(component_stats, "totals")), "label")
    return save(
        nodes.select(col("node").alias("doc_id"), "component_id", "members"), "groups"
    )


def _with_component(
    rows: DataFrame, groups: ScratchTable, key: str = "doc_id"
) -> DataFrame:
    joined = rows.join(join_side(groups).withColumnRenamed("doc_id", key), key, "left")
    return joined.withColumn("component_id", coalesce("component_id", key)).fillna(
        1, ["members"]
    )


def _find_bucket_collisions(sketches: DataFrame) -> DataFrame:
    """Return ``(bucket, doc_id)`` for multi-member buckets, with each document's ``collisions`` across all bands."""
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = save(
        members.groupBy("bucket").count().filter("count > 1"), "buckets"
    )
    collisions = F.sum("count").over(Window.partitionBy("doc_id")).alias("collisions")
    return save(
        members.join(shared_buckets.rows, "bucket").select(
            "bucket", "doc_id", collisions
        ),
        "collisions",
    ).rows


def _prefix_candidates(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Return candidate pairs ``(a, b)``, a superset of the similar pairs whose ``component_id`` values differ.

    Such a pair can only share shingles that occur in multiple components. With those sorted by ascending frequency,
    the overlap is bounded by each text's suffix length (``remains``) starting at the first shared shingle. This prunes
    texts that share only boilerplate before any pairs are generated.
    """

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        return (100 + percent) * overlap >= percent * total_size

    metadata_cols = ["doc_id", "component_id", "members"]
    doc_shingles = save(shingle_sets(texts, width, metadata_cols), "shingles").rows
    postings = doc_shingles.withColumn("size", size("shingles").cast("long"))
    postings = postings.select(
        *metadata_cols, "size", explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component_id") < F.max("component_id")).alias(
        "is_contested"
    )
    frequencies = postings.groupBy("shingle").agg(
        count("*").alias("frequency"), spans_components
    )
    shared_shingles = save(
        frequencies.filter("is_contested").drop("is_contested"), "contested"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(
        desc("frequency"), "shingle"
    )
    ranked = postings.join(shared_shingles.rows, "shingle").withColumn(
        "remains", row_number().over(frequency_window).cast("long")
    )
    prefixes = save(
        ranked.filter(100 * col("remains") >= percent * col("size")), "prefixes"
    ).rows

    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("size").alias("least_size"),
        max_by("component_id", "members").alias("largest_group"),
    )
    eligible = prefixes.join(save(shingle_stats, "holders").rows, "shingle").filter(
        meets_threshold(col("remains"), col("size") + col("least_size"))
    )
    eligible = save(eligible, "viable").rows
    # Exclude the largest component from the probe side to avoid joining its members with each other.
    probe_side = eligible.filter(col("component_id") != col("largest_group"))
    candidates = probe_side.alias("one").join(eligible.alias("other"), "shingle")
    is_cross_component = col("one.component_id") != col("other.component_id")
    can_match = meets_threshold(
        least("one.remains", "other.remains"), col("one.size") + col("other.size")
    )
    return _canonicalise_pairs(
        candidates.filter(is_cross_component & can_match), "one.doc_id", "other.doc_id"
    )


def _cluster_similar_documents(
    docs: DataFrame, sketches: DataFrame, width: int, percent: int
) -> ScratchTable:
    """Cluster the representative documents in ``sketches`` into connected components of near duplicates."""
    collisions = _find_bucket_collisions(sketches)
    colliding_ids = save(collisions.select("doc_id").distinct(), "colliding")
    texts = save(
        docs.join(join_side(colliding_ids), "doc_id", "semi").distinct(), "texts"
    ).rows

    pivots = collisions.groupBy("bucket").agg(
        max_by("doc_id", struct("collisions", "doc_id")).alias("pivot")
    )
    non_pivots = collisions.join(save(pivots, "pivots").rows, "bucket").filter(
        col("doc_id") != col("pivot")
    )
    pivot_edges = _confirmed(
        _canonicalise_pairs(non_pivots, "doc_id", "pivot"), texts, width, percent
    )
    groups = _find_components(pivot_edges.rows)

    is_split = (F.min("component_id") < F.max("component_id")).alias("is_split")
    split_buckets = (
        _with_component(non_pivots, groups)
        .groupBy("bucket")
        .agg(is_split)
        .filter("is_split")
    )
    unresolved = non_pivots.join(save(split_buckets, "split").rows, "bucket", "semi")
    unresolved = save(unresolved.select("doc_id").distinct(), "unsettled")
    if not unresolved.count:
        return groups
    unresolved_texts = _with_component(
        texts.join(join_side(unresolved), "doc_id", "semi"), groups
    )
    prefix_edges = _confirmed(
        _prefix_candidates(unresolved_texts, width, percent), texts, width, percent
    )
    return (
        _find_components(pivot_edges.rows.union(prefix_edges.rows))
        if prefix_edges.count
        else groups
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Text is split on ASCII whitespace, and A to Z are lowercased. A document's shingle set contains its distinct n-grams
    of ``shingle_words`` words, or a single shingle of all its words if it is shorter. Two documents are linked if their
    Jaccard similarity is at least ``min_percent`` percent, and each connected component forms a group.

    A null or blank text has an empty set and matches nothing. Long texts are not truncated. Rows that share a
    ``doc_id`` get the same ``component_id``. A row with a null id has no links or ``component_id`` and is not kept.
    """
    docs = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    sketches = save(minhash.sketch(docs, shingle_words), "sketches").rows
    valid = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    digests = valid.groupBy(*DIGEST_COLUMNS).agg(
        F.min("doc_id").alias("original"), count("*").alias("copies")
    )
    dup_digests = save(digests.filter("copies > 1").drop("copies"), "copied")
    mapped = valid.join(join_side(dup_digests), DIGEST_COLUMNS, "left").withColumn(
        "original", coalesce("original", "doc_id")
    )
    groups = _cluster_similar_documents(
        docs, mapped.filter("doc_id = original"), shingle_words, min_percent
    )

    joined = _with_component(
        mapped.select("doc_id", "original"), groups, "original"
    ).filter("component_id < doc_id")
    duplicates = save(
        joined.groupBy("doc_id").agg(F.min("component_id").alias("component_id")),
        "duplicates",
    )
    component_id = coalesce("component_id", "doc_id")
    is_canonical = coalesce(component_id == col("doc_id"), lit(False))
    return sketches.join(join_side(duplicates), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. Rows with a null id are dropped.
    """
    deduped = exclude_documents(
        docs, find_near_duplicates(docs, shingle_words, min_percent).filter("NOT kept")
    )
    duplicate_ids = save(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated"
    )
    if not duplicate_ids.count:
        return deduped
    tied_rows = deduped.join(
        join_side(duplicate_ids),
        deduped["doc_id"] == duplicate_ids.rows["doc_id"],
        "semi",
    )
    rows = tied_rows.select("doc_id", text_bytes(), struct("*").alias("row"))
    first_per_id = (
        rows.groupBy("doc_id").agg(min_by("row", "text").alias("row")).select("row.*")
    )
    return exclude_documents(deduped, duplicate_ids.rows).union(first_per_id)
