"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

Rotations learnt on a sample turn each vector into balanced binary codes.
Several tables index different bits of the codes; vectors whose bits agree in one
table but for at most one are candidates, and candidates are compared by the
cosine of their original vectors. Equal vectors are handled once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ticketscope.llm.components import components
from ticketscope.llm.tables import checkpointed, read

BITS = 64
LEAST_TABLES = 10
#: Share of pairs at the least cosine that may meet in no table.
MISSED = 0.01


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection (dimensions, bits) whose signs lose least of the sample's unit vectors."""
    mean = sample.mean(axis=0)
    centred = sample - mean
    rng = np.random.default_rng(seed)
    _, _, axes = np.linalg.svd(centred.T @ centred)
    axes = axes[:BITS].T
    rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
    reduced = centred @ axes
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(reduced @ rotation >= 0, 1.0, -1.0).T @ reduced)
        rotation = (left @ right).T
    return mean, axes @ rotation


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def partners(x: np.ndarray, cosine: float, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """For unit vectors, two others each at that cosine: one moved at random, one towards another of the vectors."""
    rng = np.random.default_rng(seed)
    moved = []
    for way in (rng.normal(size=x.shape), x[rng.permutation(len(x))]):
        way = way - (way * x).sum(axis=1, keepdims=True) * x
        way /= np.maximum(np.linalg.norm(way, axis=1, keepdims=True), 1e-9)
        moved.append(cosine * x + (1 - cosine ** 2) ** 0.5 * way)
    return moved[0], moved[1]


@dataclass
class Tables:
    """`count` tables with keys of `width` bits, cut one after the other from the codes of several rotations."""

    mean: np.ndarray
    projections: list[np.ndarray]
    width: int
    count: int
    #: Differing bits in the first code that hardly any pair at the least cosine exceeds.
    most: int

    @property
    def per_code(self) -> int:
        return self.projections[0].shape[1] // self.width

    def codes(self, x: np.ndarray) -> np.ndarray:
        """(rotation, vector): the signs of the rotated unit vectors as bits."""
        return np.array([_packed(x - self.mean, p) for p in self.projections])

    def keys(self, codes: np.ndarray) -> np.ndarray:
        """(table, vector): each table's bits."""
        low = np.uint64((1 << self.width) - 1)
        return np.array([codes[t // self.per_code] >> np.uint64(t % self.per_code * self.width) & low for t in range(self.count)])


def _packed(centred: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return ((centred @ projection >= 0) * (np.uint64(1) << np.arange(projection.shape[1], dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def learn_tables(sample: np.ndarray, width: int, least_cosine: float, seed: int = 5) -> Tables:
    """Tables for unit vectors like the sample's, as many as it takes for pairs at the least cosine to meet.

    The wider the keys, the fewer pairs agree in one table. So tables are added
    until at most MISSED of the sample's vectors meet a partner at that cosine in none.
    """
    tried = sample[:5000]
    others = partners(tried, least_cosine, seed)
    mean, first = learn_rotation(sample, seed=seed)
    bits = first.shape[1]
    width = min(bits, width)
    code = _packed(tried - mean, first)
    differ = max(np.bitwise_count(code ^ _packed(o - mean, first)).mean() for o in others) / bits
    tables = Tables(mean, [], width, 0, int(np.ceil(bits * differ + 5 * (bits * differ * (1 - differ)) ** 0.5)))
    apart, rounds = np.ones((2, len(tried)), dtype=bool), 50
    while tables.count < LEAST_TABLES or apart.mean(axis=1).max() > MISSED:
        turn, before = len(tables.projections), apart.sum()
        projection = first if not turn else learn_rotation(sample, rounds, seed + turn)[1]
        tables.projections.append(projection)
        own = Tables(mean, [projection], width, bits // width, 0)
        key = own.keys(own.codes(tried))
        for left, o in zip(apart, others, strict=True):
            left &= (np.bitwise_count(key ^ own.keys(own.codes(o))) > 1).all(axis=0)
        tables.count += own.count
        rounds = 50 if apart.sum() < before else 0  # few vectors can be fitted by the same rotation again and again
    return tables


def _cosine(size: int) -> callable:
    @arrow_udf("double")
    def cosine(a: pa.Array, b: pa.Array) -> pa.Array:
        x, y = _matrix(a, size), _matrix(b, size)
        return pa.array((x * y).sum(axis=1) / (np.linalg.norm(x, axis=1) * np.linalg.norm(y, axis=1)))

    return cosine


def usable(vector: str) -> Column:
    """Whether a vector has components, all finite, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _coded(size: int, tables: Tables) -> callable:
    @arrow_udf("code long, keys array<long>")
    def coded(vectors: pa.Array) -> pa.Array:
        x = _matrix(vectors, size)
        codes = tables.codes(x / np.linalg.norm(x, axis=1, keepdims=True))
        keys = pa.array(tables.keys(codes).T.ravel().view(np.int64))
        ends = pa.array(np.arange(0, len(keys) + 1, tables.count, dtype=np.int32))
        return pa.StructArray.from_arrays([pa.array(codes[0].view(np.int64)), pa.ListArray.from_arrays(ends, keys)], ["code", "keys"])

    return coded


def similar_pairs(vectors: DataFrame, size: int, least_cosine: float = 0.9, width: int | None = None,
                  sample_rows: int = 20_000, seed: int = 5) -> DataFrame:
    """Pairs (a, b) of different `vectors` (id, embedding), all of `size` components, with at least that cosine.

    The rotations are fitted on about `sample_rows` vectors chosen by a hash;
    every vector is indexed. Unless `width` is given, a table's keys have about as
    many bits as the number of vectors has, so its buckets stay small as the input
    grows, and the number of tables grows with them: about 99 % of pairs at the
    least cosine meet in one, and nearly all closer ones.
    """
    rows = vectors.count()
    if rows < 2:
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b")).limit(0)
    sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) * rows < sample_rows * (1 << 20)) if rows > sample_rows else vectors
    x = _matrix(pa.chunked_array(sample.select("embedding").toArrow().column(0)).combine_chunks(), size)
    tables = learn_tables(x / np.linalg.norm(x, axis=1, keepdims=True), width or max(8, rows.bit_length()), least_cosine, seed)

    coded = checkpointed(vectors.select("id", _coded(size, tables)("embedding").alias("c")).select("id", "c.*"))
    index = coded.select("id", "code", F.posexplode("keys").alias("table", "key"))
    flips = np.array([0, *(1 << k for k in range(tables.width))], dtype=np.uint64).view(np.int64).tolist()
    probes = (index.select(F.col("id").alias("a"), F.col("code").alias("other"), "table", "key", F.explode(F.lit(flips)).alias("flip"))
              .select("a", "other", "table", F.col("key").bitwiseXOR(F.col("flip")).alias("key")))
    differ = F.col("code").bitwiseXOR(F.col("other"))
    # Pairs that meet in tables of the first code are taken from the first of these; what only others find is made distinct.
    masks = np.array([((1 << tables.width) - 1) << (t * tables.width) for t in range(tables.per_code)], dtype=np.uint64).view(np.int64)
    first = F.coalesce(*[F.when(F.bit_count(differ.bitwiseAND(F.lit(int(mask)))) <= 1, t) for t, mask in enumerate(masks)], F.col("table"))
    met = (probes.join(index, ["table", "key"])
           .where((F.col("a") < F.col("id")) & (F.bit_count(differ) <= tables.most) & (first == F.col("table")))
           .select("a", F.col("id").alias("b")).distinct())
    return (met.join(vectors.toDF("a", "left"), "a").join(vectors.toDF("b", "right"), "b")
            .where(_cosine(size)("left", "right") >= least_cosine).select("a", "b"))


def embedding_groups(embeddings: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for each row of `embeddings` (vec_id, embedding).

    Vectors link when their cosine is at least `least_cosine`. A vector that is
    null, empty or zero, or has null or non-finite components, links with
    nothing, and vectors of different lengths don't link. `kept` marks the
    smallest vec_id of each group.
    """
    embeddings = embeddings.select("vec_id", "embedding")
    different = checkpointed(embeddings.where(usable("embedding")).groupBy("embedding")
                             .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "embedding", "copies"))
    sizes = [r[0] for r in different.select(F.size("embedding")).distinct().collect()]
    pairs = different.sparkSession.createDataFrame([], "a long, b long")
    for size in sizes:
        pairs = pairs.union(similar_pairs(different.where(F.size("embedding") == size).select("id", "embedding"), size, least_cosine))
    pairs = checkpointed(pairs)
    both = pairs.union(pairs.select("b", "a")).toDF("id", "other")
    linked = (both.join(different.select(F.col("id").alias("other"), "copies"), "other")
              .groupBy("id").agg(F.sum("copies").alias("others")))
    groups = checkpointed(different.join(linked, "id", "left").join(components(pairs), "id", "left").select(
        F.col("embedding").alias("same"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component_id", "id").alias("component")))
    component = F.coalesce("component", "vec_id")
    return (embeddings.join(groups, F.when(usable("embedding"), F.col("embedding")) == F.col("same"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return embedding_groups(read(spark, folder, "embeddings"))
