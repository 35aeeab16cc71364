"""Grouping near-duplicate documents with MinHash.

Documents with equal shingle sets are folded into one first. The others meet in banded buckets of
their one-permutation signatures. Each bucket proposes a star, not all its pairs, and every link is
confirmed on the full sets, so there are no false links. A true link is missed only if the two
documents share no bucket: about ``(1 - J**rows_per_band)**bands``, which by default is 3 in
100,000 at a similarity of 0.8, and less than 1 in 10 million at 0.85.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, max_by

from creditloom.llm.components import connected_components, find_component_roots
from creditloom.llm.corpus import deduplicate_by_id, text_or_empty
from creditloom.llm.minhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from creditloom.llm.stars import BLOCK_SETS, Pairs, verify_candidate_stars
from creditloom.llm.storage import store
from creditloom.llm.text_arrays import to_binary_array, split_words, iter_text_chunks


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = 44,
    rows_per_band: int = 7,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Each document's ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``.

    Documents are linked if their sets of word shingles share ``percent`` of their union, with A-Z
    lower-cased. A component is named after its smallest id, and that document is kept.

    A text with fewer words than a shingle has one shingle. Null and empty texts have none and are
    linked to nothing; long ones are read whole. Rows without an id are left out, rows that share
    one count once, and other columns are ignored.
    """
    docs = deduplicate_by_id(
        docs.select(col("doc_id").cast("long").alias("id"), text_or_empty()), "id"
    )
    signed = _with_canonical_ids(
        store(_compute_document_signatures(docs, shingle_words, bands, rows_per_band))
    )
    edges = _build_star_edges(signed.filter("id = original and size > 0"))
    wanted = edges.select(explode(array("hub", "id")).alias("id")).distinct()
    sets = store(
        _build_document_shingles(docs.join(wanted, "id", "semi"), shingle_words)
    )
    links = verify_candidate_stars(
        edges,
        sets,
        percent,
        _build_spanning_links,
        _flag_outside_largest_component,
        block_sets,
    )
    components = connected_components(links)

    component = coalesce("component", "original")
    return signed.join(
        components.withColumnRenamed("id", "original"), "original", "left"
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == col("id")).alias("kept"),
    )


def _compute_document_signatures(
    docs: DataFrame, shingle_words: int, bands: int, rows_per_band: int
) -> DataFrame:
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            shingles, sizes = build_shingle_sets(
                split_words(chunk["text"]), shingle_words
            )
            keys = compute_band_keys(
                compute_signatures(shingles, sizes, bands * rows_per_band), bands
            )
            digests = map(
                xxhash.xxh3_128_digest, np.split(shingles, np.cumsum(sizes)[:-1])
            )
            buckets = pa.FixedSizeListArray.from_arrays(keys.ravel(), bands)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "size": sizes,
                    "digest": list(digests),
                    "buckets": buckets.cast(pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(
        sign, "id long, size long, digest binary, buckets array<long>"
    )


def _build_document_shingles(docs: DataFrame, shingle_words: int) -> DataFrame:
    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = build_shingle_sets(split_words(chunk["text"]), shingle_words)
            yield pa.record_batch(
                {"id": chunk["id"], "elements": to_binary_array(*sets)}
            )

    return docs.mapInArrow(shingle, "id long, elements binary")


def _with_canonical_ids(signed: DataFrame) -> DataFrame:
    """Add the ``original``: the smallest id that has the same, non-empty set."""
    copied = _find_duplicate_keys(signed.filter("size > 0"), "digest", "original")
    joined = signed.join(copied, "digest", "left").drop("digest")
    return store(joined.withColumn("original", coalesce("original", "id")))


def _build_star_edges(originals: DataFrame) -> DataFrame:
    members = originals.select("id", "size", explode("buckets").alias("bucket"))
    joined = members.join(_find_duplicate_keys(members, "bucket", "hub"), "bucket")
    return store(joined.filter("id != hub").select("hub", "id", "size"))


def _find_duplicate_keys(rows: DataFrame, key: str, smallest: str) -> DataFrame:
    """The smallest id of each key that several rows have; stored, so that a join can be split."""
    groups = rows.groupBy(key).agg(F.min("id").alias(smallest), count("*").alias("n"))
    return store(groups.filter("n > 1").drop("n"))


def _build_spanning_links(n_rows: int, left: np.ndarray, right: np.ndarray) -> Pairs:
    roots = find_component_roots(n_rows, left, right)
    linked = np.flatnonzero(roots != np.arange(n_rows))
    return linked, roots[linked]


def _flag_outside_largest_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Members of a star's largest component have nothing to gain from meeting each other."""
    placed = members.join(connected_components(links), "id", "left")
    placed = store(placed.withColumn("component", coalesce("component", "id")))
    sizes = placed.groupBy("group", "component").count()
    main = sizes.groupBy("group").agg(max_by("component", "count").alias("main"))
    return placed.join(store(main), "group").select(
        *members.columns, (col("component") != col("main")).alias("open")
    )
