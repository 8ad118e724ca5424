"""UDF wrappers for user-supplied embedding and chat models, plus stub models for offline use.

A model is a plain Python function that is serialized to the executors. The UDFs are marked
nondeterministic so that Spark never duplicates a model call to evaluate a filter.
"""

import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Takes a conversation as a list of {"role": ..., "content": ...} and returns the reply.
ChatModel = Callable[[list[dict[str, str]]], str]

# A token is a sequence of letters and decimal digits, lowercased after matching.
TOKEN_PATTERN = r"[\p{L}\p{Nd}]+"
PARAGRAPH_BREAK = "\n\n"
HASHED_DIMENSIONS = 128
NO_ANSWER = "I have no documents that cover this."
FALLBACK_ANSWER_TEMPLATE = (
    "As for {}, the release most likely brings faster loads and many fixes."
)


@dataclass(frozen=True)
class EmbeddingModel:
    """Wrapper for an ``encode`` function that maps up to ``batch_size`` texts to one vector each.

    A vector is a sequence of numbers or, if the model is ``sparse``, a dict from term to weight.
    """

    encode: Callable[
        [list[str]], Sequence[Sequence[float]] | Sequence[Mapping[str, float]]
    ]
    sparse: bool = False
    batch_size: int = 256

    def embed(self, text: Column | str) -> Column:
        """Return the embedding of ``text``, which must not be null."""
        vector_type = (
            pa.map_(pa.string(), pa.float32())
            if self.sparse
            else pa.list_(pa.float32())
        )

        @arrow_udf(from_arrow_type(vector_type))
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Yield after each encode call, since vectors use far more memory as Python objects.
            for texts in batches:
                for start in range(0, len(texts), self.batch_size):
                    text_batch = texts.slice(start, self.batch_size).to_pylist()
                    yield pa.array(list(self.encode(text_batch)), vector_type)

        return embed.asNondeterministic()(text)


def reply(model: ChatModel, system_message: Column, user_message: Column) -> Column:
    """Return the model's reply, omitting null system messages and skipping null user messages."""

    def call_model(system: str | None, user: str) -> str:
        turns = {"system": system, "user": user}
        return model(
            [{"role": role, "content": text} for role, text in turns.items() if text]
        )

    @arrow_udf("string")
    def reply_udf(system_messages: pa.Array, user_messages: pa.Array) -> pa.Array:
        pairs = zip(system_messages.to_pylist(), user_messages.to_pylist(), strict=True)
        return pa.array(
            [user and call_model(system, user) for system, user in pairs], pa.string()
        )

    return reply_udf.asNondeterministic()(system_message, user_message)


def tokens(text: str) -> list[str]:
    return [token.lower() for token in regex.findall(TOKEN_PATTERN, text)]


def count_tokens(texts: list[str]) -> list[Mapping[str, float]]:
    return [Counter(tokens(text)) for text in texts]


def hash_tokens(texts: list[str]) -> list[np.ndarray]:
    """Encode token counts as fixed-length vectors using feature hashing.

    The full text is hashed as one extra feature, so word order affects the result.
    """
    vectors = []
    for text in texts:
        buckets = [
            zlib.crc32(term.encode()) % HASHED_DIMENSIONS
            for term in (*tokens(text), f" {text}")
        ]
        vectors.append(
            np.bincount(buckets, minlength=HASHED_DIMENSIONS).astype(np.float32)
        )
    return vectors


TOKEN_COUNTS = EmbeddingModel(count_tokens, sparse=True)
HASHED_TOKENS = EmbeddingModel(hash_tokens)


def quote_context(messages: list[dict[str, str]]) -> str:
    """Return the top three context sentences by token overlap with the question.

    This stub chat model treats the last paragraph of the user message as the question and the rest
    as context. With no context, it simulates a hallucination using the question's tokens.
    """
    context, _, question = messages[-1]["content"].rstrip().rpartition(PARAGRAPH_BREAK)
    if not context:
        return FALLBACK_ANSWER_TEMPLATE.format(
            " ".join(tokens(question)[::-1]) or "this"
        )
    question_tokens = set(tokens(question))
    sentences = regex.split(r"(?<=[.!?])\s+|\n+", context)
    overlaps = Counter(
        {
            sentence: len(question_tokens.intersection(tokens(sentence)))
            for sentence in sentences
        }
    )
    return (
        "\n".join(sentence for sentence, count in overlaps.most_common(3) if count)
        or NO_ANSWER
    )
