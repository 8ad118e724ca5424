"""Vector search over passages with embeddings precomputed by a hosted model.

Prompts are keyed by ``prompt_id`` and passages by ``passage_id``. Rows whose ``embedding`` is not
a valid vector of length ``dimensions`` are excluded.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbside.functions.vectors import is_valid_vector
from curbside.operators.similarity import EMBEDDING, find_nearest_neighbours

DEFAULT_HITS = 3


def with_usable_vectors(df: DataFrame, dimensions: int) -> DataFrame:
    return df.filter(is_valid_vector(col(EMBEDDING), dimensions))


def search_passages(
    prompts_df: DataFrame,
    passages_df: DataFrame,
    dimensions: int,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Return the top ``k`` passages per prompt, with their columns, ``score`` and ``hit_rank``."""
    return find_nearest_neighbours(
        with_usable_vectors(prompts_df, dimensions),
        with_usable_vectors(passages_df, dimensions),
        k,
        "prompt_id",
        ["passage_id"],
    )
