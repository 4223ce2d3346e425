"""Near-duplicate embedding detection using an inverted file with product quantisation (IVF-PQ).

Exact duplicates are counted and collapsed into one vector. Each vector is assigned to one inverted
list and probes its nearest lists. Lookup tables give approximate distances to the members' PQ
codes, and candidate pairs are verified with exact cosine similarity. The distance bound includes
each code's quantisation error, so links can only be missed in unprobed lists. Tasks return link
counts and a spanning forest rather than all matching pairs.

Members within half the threshold angle of their list's centroid form its *core*, and are all linked
to each other. In oversized lists these links are counted directly to avoid a quadratic search.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.arrays import union_sets
from beatbook.llm.batches import (
    binary_array,
    list_array,
    flatten_text_bytes,
    rebatch_by_key,
)
from beatbook.llm.grouping import (
    seeded_sample,
    settle,
    with_component_ids,
    with_slice_counts,
)
from beatbook.llm.quantiser import Quantiser, l2_normalise
from beatbook.operators.joins import join_with

THRESHOLD = 0.93
RECALL = 0.998
SAMPLE_SIZE = 32_768
VECTORS_PER_SLICE = 4096
VECTORS_PER_PASS = 2**20

_SAMPLES_PER_LIST = 16
# Each vector is sent to about half the lists it probes, so one pass shuffles it about twice.
_PROBES_PER_PASS = 4
_VECTOR_BATCH_SIZE = 512
_FLOAT32_TOLERANCE = 1e-3
_FLOAT64_TOLERANCE = 1e-9


def group_similar_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    sample_size: int = SAMPLE_SIZE,
    slice_vectors: int = VECTORS_PER_SLICE,
    pass_vectors: int = VECTORS_PER_PASS,
) -> DataFrame:
    """Cluster embeddings by linking rows whose cosine similarity is at least ``threshold``.

    Expects ``vec_id``, ``embedding`` and ``label`` columns. Returns each row's ``vec_id``,
    ``n_links`` to other rows, ``component_id`` (the minimum id in its connected component) and
    ``kept`` (whether it has that id). Only vectors with the same label and dimension are compared.

    The quantiser is trained on up to ``sample_size`` vectors, with at most one inverted list per 16
    samples. Every vector is indexed and probes enough lists to achieve ``recall`` for pairs exactly
    at the threshold. Lists larger than ``slice_vectors`` are split across tasks. Each search pass
    shuffles about twice the input size or twice ``pass_vectors``, whichever is larger.

    Rows get no links if the label is null, or if the vector is null, empty, all zeros or contains
    a null or non-finite value. Duplicate rows link to each other. Rows with a null id can link but
    are never kept, and a component's id is null only if all its ids are. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be a cosine above 0")
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    hashed_df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector")
    ).withColumn("node", F.when(_is_valid_embedding(), _content_hash()))
    nodes = settle(
        hashed_df.groupBy("node")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("node").alias("copies"),
            F.first(F.xxhash64("label", F.size("vector"))).alias("label_hash"),
            F.first("vector").alias("vector"),
        )
        .filter("copies > 0")
    )
    quantiser = _train_quantiser(nodes, threshold, recall, sample_size)
    index = settle(_build_index(nodes, quantiser, threshold))
    num_passes = math.ceil(
        quantiser.probes / _PROBES_PER_PASS * min(index.count() / pass_vectors, 1)
    )
    matches = _search_index(index, quantiser, threshold, slice_vectors, num_passes)

    degrees = matches.groupBy("node").agg(F.sum("links").alias("links"))
    link_counts = nodes.join(degrees, "node", "left").select(
        "node",
        "first_id",
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    components = with_component_ids(link_counts, matches.select("node", "root"))
    component_id = F.coalesce("component_id", "vec_id")
    id_mapping = settle(hashed_df.select("vec_id", "node"))
    return join_with(id_mapping, components, ["node"], "salted", "left").select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _is_valid_embedding() -> Column:
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    return F.isnotnull("label") & is_finite & F.exists("vector", lambda x: x != 0)


def _content_hash() -> Column:
    """Hash the label and vector to 128 bits, making the risk of collisions negligible."""
    return F.concat_ws(
        "-", *(F.hex(F.xxhash64(F.lit(seed), "label", "vector")) for seed in (1, 2))
    )


def _train_quantiser(
    nodes: DataFrame, threshold: float, recall: float, sample_size: int
) -> Quantiser:
    """Train a quantiser for the most common vector dimension, with about sqrt(n) inverted lists."""
    sample = seeded_sample(nodes, "node", sample_size).select("vector").toArrow()
    if not len(sample):
        return Quantiser.fit(np.ones((1, 1)), 1, threshold, recall)
    vectors = sample["vector"].combine_chunks()
    dims = vectors.value_lengths().to_numpy()
    vectors = _to_normalised_matrix(vectors.filter(dims == np.bincount(dims).argmax()))
    max_label_count = nodes.groupBy("label_hash").count().agg(F.max("count")).first()[0]
    num_lists = min(
        math.isqrt(max_label_count), math.ceil(len(vectors) / _SAMPLES_PER_LIST)
    )
    return Quantiser.fit(vectors, num_lists, threshold, recall)


def _build_index(nodes: DataFrame, quantiser: Quantiser, threshold: float) -> DataFrame:
    """Add the ``lists`` to probe, plus ``codes``, ``error`` and ``is_core`` for the first list."""
    min_core_cosine = math.sqrt((1 + threshold) / 2) + _FLOAT64_TOLERANCE

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths().to_numpy()
            for dim in np.unique(dims):
                for row_indices in _iter_row_batches(np.flatnonzero(dims == dim)):
                    chunk = batch.take(row_indices)
                    offsets = np.arange(len(row_indices) + 1)
                    unit_vectors = _to_normalised_matrix(chunk["vector"])
                    list_ids, codes, errors = quantiser.encode(unit_vectors)
                    index_cols = {
                        "lists": list_array(
                            list_ids.ravel(), offsets * list_ids.shape[1]
                        ),
                        "codes": binary_array(codes.ravel(), offsets * codes.shape[1]),
                        "error": errors,
                        "is_core": quantiser.centre_cosines(
                            unit_vectors, list_ids[:, 0]
                        )
                        >= min_core_cosine,
                    }
                    yield pa.record_batch(
                        dict(zip(chunk.column_names, chunk.columns)) | index_cols
                    )

    vectors = nodes.drop("first_id")
    index_ddl = "lists array<long>, codes binary, error float, is_core boolean"
    return vectors.mapInArrow(encode_batches, f"{vectors.schema.toDDL()}, {index_ddl}")


def _search_index(
    index: DataFrame,
    quantiser: Quantiser,
    threshold: float,
    slice_vectors: int,
    num_passes: int,
) -> DataFrame:
    """Return materialised rows of ``node``, a partial ``links`` count and a connected ``root``.

    Each pair is searched only in the higher-numbered of its two lists to avoid double counting.
    Lists are searched in passes, each of which cleans up its shuffle files before the next starts.
    Additional probes therefore increase run time but not executor disk usage.
    """
    assigned_list = F.col("lists")[0]
    probes = (
        index.withColumn("list", F.explode("lists"))
        .filter(F.col("list") >= assigned_list)
        .withColumns(
            {
                "cell": F.xxhash64("label_hash", "list"),
                "is_home": F.col("list") == assigned_list,
            }
        )
        .withColumn("is_core", F.col("is_core") & F.col("is_home"))
        .drop("lists", "label_hash")
    )
    size_exprs = {
        "member_slices": F.expr("int(is_home)"),
        "query_slices": F.expr("int(NOT is_core)"),
    }
    sliced_df = with_slice_counts(
        probes, "cell", slice_vectors, **size_exprs
    ).withColumn("is_core", F.col("is_core") & (F.col("member_slices") > 1))
    search = partial(_search_tiles, quantiser=quantiser, threshold=threshold)
    results = [_links_within_cores(sliced_df.filter("is_core"))]
    for pass_index in range(num_passes):
        tiles = _assign_tiles(
            sliced_df.filter(F.pmod("cell", F.lit(num_passes)) == pass_index)
        )
        results.append(tiles.mapInArrow(search, "node string, links long, root string"))
    return reduce(DataFrame.union, map(settle, results))


def _links_within_cores(members: DataFrame) -> DataFrame:
    cores = members.groupBy("cell").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    joined_df = join_with(members, settle(cores), ["cell"])
    return joined_df.selectExpr("node", "size - copies AS links", "root")


def _assign_tiles(probes: DataFrame) -> DataFrame:
    """Split each cell into a tile grid, replicating members along rows and queries down columns."""
    slice_cols = "member_slices", "query_slices"
    row, column = (F.pmod(F.xxhash64("node"), F.col(name)) for name in slice_cols)
    rows, columns = (F.sequence(F.lit(0), F.col(name) - 1) for name in slice_cols)
    query_tiles = F.transform(rows, lambda i: F.array(i, column))
    member_tiles = F.transform(columns, lambda j: F.array(row, j))
    tile_coords = (
        F.when(F.col("is_core"), member_tiles)
        .when(F.col("is_home"), F.array_union(query_tiles, member_tiles))
        .otherwise(query_tiles)
    )
    return (
        probes.withColumn("place", F.explode(tile_coords))
        .withColumn("tile", F.xxhash64("cell", "place"))
        .withColumn("is_member", F.col("is_home") & (F.col("place")[0] == row))
        .withColumn("is_query", ~F.col("is_core") & (F.col("place")[1] == column))
        .drop("cell", "place", *slice_cols)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    for tile in rebatch_by_key(batches, "tile", limit=1):
        members = np.flatnonzero(tile["is_member"])
        if not len(members):
            continue
        vectors = _to_normalised_matrix(tile["vector"])
        copies = tile["copies"].to_numpy()
        in_other_list = ~np.asarray(tile["is_home"])
        is_core = np.asarray(tile["is_core"])
        codes = flatten_text_bytes(tile["codes"])[0].reshape(len(tile), -1)[members]
        search_radius = (
            math.sqrt(2 - 2 * threshold) + tile["error"].to_numpy()[members, None]
        )
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))

        for queries in _iter_row_batches(np.flatnonzero(tile["is_query"])):
            distances = quantiser.distances(
                vectors[queries], tile["list"][0].as_py(), codes
            )
            is_candidate = distances <= search_radius**2 + _FLOAT32_TOLERANCE
            is_candidate &= (
                in_other_list[queries]
                | is_core[members, None]
                | (members[:, None] < queries)
            )
            rows = np.flatnonzero(is_candidate.any(axis=1))
            cols = np.flatnonzero(is_candidate.any(axis=0))
            left, right = members[rows], queries[cols]
            is_match = is_candidate[rows][:, cols] & (
                vectors[left] @ vectors[right].T >= threshold
            )
            link_counts[left] += is_match @ copies[right]
            link_counts[right] += copies[left] @ is_match
            rows, cols = np.nonzero(is_match & (roots[left, None] != roots[right]))
            roots = union_sets(roots, left[rows], right[cols])

        output_cols = {
            "node": tile["node"],
            "links": link_counts,
            "root": tile["node"].take(roots),
        }
        yield pa.record_batch(output_cols).filter(link_counts > 0)


def _iter_row_batches(row_indices: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(row_indices), _VECTOR_BATCH_SIZE):
        yield row_indices[start : start + _VECTOR_BATCH_SIZE]


def _to_normalised_matrix(vectors: pa.ListArray) -> np.ndarray:
    return l2_normalise(vectors.flatten().to_numpy().reshape(len(vectors), -1))
