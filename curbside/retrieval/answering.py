"""Build chat requests and generate answers for a table of prompts.

``prompts`` has the columns ``prompt_id``, ``system_message`` and ``prompt``. Null, empty and
whitespace-only prompts are never sent to a model.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    get,
    lit,
    size,
    struct,
    when,
)

from curbside.functions.text import has_words
from curbside.operators.similarity import EMBEDDING, find_nearest_neighbours
from curbside.retrieval.index import rebuild_index
from curbside.retrieval.models import (
    PARAGRAPH_BREAK,
    TOKEN_COUNTS,
    ChatModel,
    EmbeddingModel,
    quote_context,
    reply,
)
from curbside.retrieval.search import DEFAULT_HITS
from curbside.workspace import materialize


def build_chat_requests(prompts: DataFrame, hits: DataFrame) -> DataFrame:
    """Return each prompt's ranked ``hits``, their concatenated ``context`` and its chat messages.

    ``user_message`` is the context followed by the prompt, or null for a blank prompt.
    """
    hit_cols = [name for name in hits.columns if name not in ("prompt_id", "hit_rank")]
    sorted_hits = array_sort(collect_list(struct("hit_rank", *hit_cols)))
    hits_by_prompt = hits.groupBy("prompt_id").agg(sorted_hits.alias("hits"))

    passages = col("hits.passage")
    system_message = col("system_message")
    user_message = array_join(array_append(passages, col("prompt")), PARAGRAPH_BREAK)
    return (
        prompts.join(hits_by_prompt, "prompt_id", "left")
        .withColumn("hits", coalesce("hits", array()))
        .select(
            "prompt_id",
            "hits",
            array_join(passages, PARAGRAPH_BREAK).alias("context"),
            when(system_message != "", system_message).alias("system_message"),
            when(_has_prompt(), user_message).alias("user_message"),
        )
    )


def answer_without_context(
    prompts: DataFrame, chat_model: ChatModel = quote_context
) -> DataFrame:
    """Generate and materialize an answer for each prompt, with no system message or context."""
    user_message = when(_has_prompt(), col("prompt"))
    answers = _repartition_requests(prompts.select("prompt_id", "prompt")).select(
        "prompt_id",
        when(_has_prompt(), "answered").otherwise("skipped").alias("status"),
        user_message.alias("user_message"),
        reply(chat_model, lit(None).cast("string"), user_message).alias("answer"),
    )
    return materialize(answers)


def answer_from_documents(
    documents: DataFrame,
    prompts: DataFrame,
    index_table: str,
    embedding_model: EmbeddingModel = TOKEN_COUNTS,
    chat_model: ChatModel = quote_context,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Rebuild the index in ``index_table``, then answer each prompt from it."""
    index = rebuild_index(documents, index_table, embedding_model)
    return answer_from_index(index, prompts, embedding_model, chat_model, k)


def answer_from_index(
    index: DataFrame,
    prompts: DataFrame,
    embedding_model: EmbeddingModel,
    chat_model: ChatModel = quote_context,
    k: int = DEFAULT_HITS,
) -> DataFrame:
    """Generate and materialize answers using each prompt's system message and top ``k`` passages.

    ``embedding_model`` must be the model used to build ``index``. Only passages with a positive
    similarity score are included.
    """
    valid_prompts = prompts.filter(_has_prompt())
    queries = valid_prompts.select(
        "prompt_id", embedding_model.embed("prompt").alias(EMBEDDING)
    )
    hits = find_nearest_neighbours(
        materialize(queries),
        index.drop("uri"),
        k,
        "prompt_id",
        ["doc_id", "passage_no"],
    )
    answers = _repartition_requests(
        build_chat_requests(prompts, hits.filter(col("score") > 0))
    ).select(
        "prompt_id",
        "context",
        size("hits").alias("passages_used"),
        get("hits", 0)["score"].alias("best_score"),
        reply(chat_model, col("system_message"), col("user_message")).alias("answer"),
    )
    return materialize(answers)


def _has_prompt() -> Column:
    return has_words(col("prompt"))


def _repartition_requests(requests: DataFrame) -> DataFrame:
    """Repartition requests to the default parallelism.

    Requests are small but slow to process, so size-based partitioning would create too few tasks.
    """
    return requests.repartition(
        requests.sparkSession.sparkContext.defaultParallelism, "prompt_id"
    )
