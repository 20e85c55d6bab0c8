"""Low-dimensional embeddings that place accounts with similar neighbourhoods close together."""

from pyspark.ml.feature import PCA, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from repostnet.graph.blocks import Blocks
from repostnet.graph.dictionary import Graph

# Each signal uses one bit of a 64-bit hash of the key.
N_SIGNALS = 48


def vertex_embeddings(graph: Graph, dimensions: int = 24, hops: int = 4) -> DataFrame:
    """Return (name_key, embedding) with unit vectors, so dot product equals cosine similarity.

    Every account starts with random signals, which are averaged over its neighbours ``hops`` times,
    with hubs down-weighted (after Chen et al., "Fast and Accurate Network Embeddings via Very
    Sparse Random Projection", 2019). PCA then reduces the result to the embedding. The fitted
    model is one small matrix, so unlike a word2vec table it does not grow with the graph.
    """
    if not 0 < dimensions <= N_SIGNALS:
        raise ValueError(
            f"dimensions must lie between 1 and {N_SIGNALS}, not {dimensions}"
        )
    smoothed = _smoothed_signals(graph, hops)
    if graph.n_vertices > 1:
        vectors = smoothed.withColumn("signals", array_to_vector("signals"))
        model = PCA(k=dimensions, inputCol="signals", outputCol="reduced").fit(vectors)
        reduced = model.transform(vectors)
    else:
        reduced = smoothed.withColumn(
            "reduced", array_to_vector(F.slice("signals", 1, dimensions))
        )
    normalised = Normalizer(inputCol="reduced", outputCol="embedding").transform(
        reduced
    )
    embedding = vector_to_array("embedding", "float32").alias("embedding")
    return normalised.select("name_key", embedding)


def _smoothed_signals(graph: Graph, hops: int) -> DataFrame:
    """Return (name_key, signals) with unit vectors averaged over neighbours ``hops`` times."""
    signs = (
        f"tinyint(2 * bit_get(xxhash64(name_key), {bit}) - 1)"
        for bit in range(N_SIGNALS)
    )
    return Blocks.from_graph(graph).smooth(
        graph.vertices, array(*map(expr, signs)), hops
    )
