"""DuckDB reference queries for the model-independent outputs of the retrieval jobs."""

_WORD_PATTERN = r"[^ \t\n\r\f\v]+"


def _usable_vectors_query(table: str, predicate: str = "true") -> str:
    return f"""(
        FROM {table}
        WHERE len(embedding) = 32 AND len([x FOR x IN embedding IF isfinite(x)]) = 32
          AND len([x FOR x IN embedding IF x <> 0]) > 0 AND {predicate}
    )"""


def _top_hits_query(passages_query: str) -> str:
    return f"""
    SELECT prompt_id, hit.*
    FROM {_usable_vectors_query("chat_prompts")} asked, LATERAL (
        SELECT passage_id, passage,
               list_cosine_similarity(asked.embedding::DOUBLE[], embedding::DOUBLE[]) AS score,
               (row_number() OVER (ORDER BY round(score, 9) DESC, passage_id))::INT AS hit_rank
        FROM {passages_query}
        QUALIFY hit_rank <= 3
    ) hit
    """


def _token_weights(table: str, key_columns: str, text_column: str) -> str:
    return rf"""(
        SELECT {key_columns}, lower(token) AS token,
               count(*) / sqrt(sum(count(*) ** 2) OVER (PARTITION BY {key_columns})) AS weight
        FROM (SELECT *, unnest(regexp_extract_all({text_column}, '[\pL\p{{Nd}}]+')) AS token FROM {table})
        GROUP BY {key_columns}, lower(token)
    )"""


CURRENT_PASSAGES = f"""
WITH latest AS (
    SELECT DISTINCT ON (uri) uri, doc_id, regexp_extract_all(body, '{_WORD_PATTERN}') AS words
    FROM release_notes
    ORDER BY fetched_at DESC, doc_id DESC
),
placed AS (
    SELECT uri, doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM latest
)
SELECT uri, doc_id, (place // 100)::INT AS passage_no,
       string_agg(word, ' ' ORDER BY place) AS passage
FROM placed
GROUP BY 1, 2, 3
"""

RETRIEVED_CONTEXTS = f"""
WITH passages AS ({CURRENT_PASSAGES}),
scores AS (
    SELECT prompt_id, doc_id, passage_no, sum(asked.weight * offered.weight) AS score
    FROM {_token_weights("chat_prompts", "prompt_id", "prompt")} asked
    JOIN {_token_weights("passages", "doc_id, passage_no", "passage")} offered USING (token)
    GROUP BY ALL
),
hits AS (
    SELECT *, row_number() OVER best_first AS hit_rank
    FROM scores JOIN passages USING (doc_id, passage_no)
    WINDOW best_first AS (PARTITION BY prompt_id ORDER BY round(score, 9) DESC, doc_id, passage_no)
    QUALIFY hit_rank <= 3
)
SELECT prompt_id, coalesce(string_agg(passage, e'\\n\\n' ORDER BY hit_rank), '') AS context,
       count(passage)::INT AS passages_used, arg_min(score, hit_rank) AS best_score
FROM chat_prompts LEFT JOIN hits USING (prompt_id)
GROUP BY prompt_id
"""

RETRIEVE_TOP_K = f"""
SELECT prompt_id, hit_rank, passage_id, score FROM ({_top_hits_query(_usable_vectors_query("manual_passages"))})
"""

ASSEMBLE_PROMPTS = f"""
WITH found AS (
    SELECT prompt_id, string_agg(passage, e'\\n\\n' ORDER BY hit_rank) AS context,
           list(passage_id ORDER BY hit_rank) AS passage_ids
    FROM ({_top_hits_query(_usable_vectors_query("manual_passages", "length(passage) > 0"))})
    GROUP BY prompt_id
)
SELECT prompt_id, nullif(system_message, '') AS system_message,
       concat_ws(e'\\n\\n', context, prompt) AS user_message,
       coalesce(passage_ids, []) AS passage_ids
FROM chat_prompts LEFT JOIN found USING (prompt_id)
WHERE regexp_matches(prompt, '{_WORD_PATTERN}')
"""
