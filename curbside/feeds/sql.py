"""DuckDB reference queries for the JSON jobs that produce exact results."""

_DOCUMENT = "CASE WHEN json_valid(body) THEN body::JSON END"
_NUMBERS = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _products_sql(pages: str = "product_pages") -> str:
    return f"""(
        WITH pages AS (SELECT *, json_extract({_DOCUMENT}, '$.products') AS listed FROM {pages}),
        entries AS (
            SELECT * EXCLUDE (body, listed), unnest(json_extract(listed, '$[*]')) AS product,
                   unnest(range(json_array_length(listed)::INT)) AS product_no
            FROM pages WHERE json_type(listed) = 'ARRAY'
        )
        FROM entries WHERE json_type(product) = 'OBJECT'
    )"""


def _text_field_sql(key: str) -> str:
    return rf"""
    CASE WHEN json_type(product, '$.{key}') IS NULL THEN 'N/A'
         WHEN json_type(product, '$.{key}') = 'DOUBLE'
             THEN regexp_replace(product ->> '$.{key}', '\.0$', '')
         ELSE product ->> '$.{key}' END"""


def _string_field_sql(key: str) -> str:
    return f"CASE WHEN json_type(product, '$.{key}') = 'VARCHAR' THEN product ->> '$.{key}' END"


def _number(key: str) -> str:
    return f"(CASE WHEN json_type(product, '$.{key}') IN {_NUMBERS} THEN product ->> '$.{key}' END)"


def _integer_field_sql(json_expr: str, key: str) -> str:
    return f"""
    CASE WHEN json_type({json_expr}, '$.{key}') IN ('BIGINT', 'UBIGINT')
         THEN try_cast({json_expr} ->> '$.{key}' AS BIGINT) END"""


# Compute the average on integers scaled by 1e9 so that half-cent ties round exactly.
BRAND_PRICES = f"""
WITH priced AS (
    SELECT {_text_field_sql("brand")} AS brand,
           ({_number("price")}::DECIMAL(28, 9) * 1000000000)::HUGEINT AS price
    FROM {_products_sql()}
)
SELECT brand, count(*) AS product_count, count(price) AS priced_count,
       sign(sum(price)) * ((abs(sum(price)) // count(price) + 5000000) // 10000000) / 100
           AS avg_price
FROM priced
GROUP BY brand
"""

BRAND_AVG_PRICE = f"""
SELECT brand, avg_price,
       row_number() OVER (ORDER BY avg_price DESC NULLS LAST, brand NULLS LAST) AS price_rank
FROM ({BRAND_PRICES})
"""

PROJECT_PRODUCT_COLUMNS = f"""
SELECT fetch_id, product_no::INT AS product_no, {_text_field_sql("brand")} AS brand,
       {_text_field_sql("price")} AS price, {_text_field_sql("category")} AS category
FROM {_products_sql()}
"""

_DOWNLOADED_PAGES = """(
    SELECT uri, decode(payload) AS body
    FROM (SELECT DISTINCT ON (uri) * FROM remote_files WHERE uri LIKE '%.json' ORDER BY -object_id)
)"""

PROJECT_DOWNLOADED_PRODUCTS = f"""
SELECT uri, product_no::INT AS product_no, {_text_field_sql("title")} AS title, {_text_field_sql("price")} AS price
FROM {_products_sql(_DOWNLOADED_PAGES)}
"""

STORE_QUERY_RESULT = f"""
SELECT category, count(*) AS product_count, count(DISTINCT brand) AS brand_count
FROM ({PROJECT_PRODUCT_COLUMNS})
GROUP BY category
"""

QUERY_JSON_FILES = f"""
WITH kept AS (
    SELECT {_number("price")}::DOUBLE AS price, {_number("stock")}::DOUBLE AS stock,
           {_string_field_sql("maker.brand")} AS brand,
           list_distinct([
               tag ->> '$' FOR tag IN json_extract(product, '$.tags[*]')
               IF json_type(tag) = 'VARCHAR'
           ]) AS tags
    FROM {_products_sql()}
)
SELECT tag, count(*) AS product_count, count(DISTINCT brand) AS maker_count,
       (sum(try_cast(stock AS INT)) FILTER (stock % 1 = 0))::BIGINT AS total_stock,
       avg(price) AS avg_price
FROM (SELECT *, unnest(if(len(tags) > 0, tags, [NULL])) AS tag FROM kept)
GROUP BY tag
"""

PRODUCT_JSON_SCHEMA = f"""
WITH products AS {_products_sql()},
uses AS (
    SELECT member.key AS key_name,
           CASE WHEN member.type NOT IN {_NUMBERS}
                    THEN nullif(replace(lower(member.type), 'varchar', 'string'), 'null')
                WHEN member.value::DOUBLE % 1 = 0 THEN 'integer'
                ELSE 'number' END AS kind
    FROM products, json_each(product) member
)
SELECT key_name,
       CASE WHEN count(kind) = 0 THEN 'unknown'
            WHEN count(DISTINCT kind) = 1 THEN min(kind)
            WHEN bool_and(kind IN ('integer', 'number')) THEN 'number'
            ELSE 'mixed' END AS inferred_type,
       count(kind) AS value_count, count(*) - count(kind) AS null_count,
       (SELECT count(*) FROM products) - count(*) AS absent_count
FROM uses
GROUP BY key_name
"""

PRODUCT_CATALOG_SNAPSHOT = f"""
SELECT {_integer_field_sql("product", "id")} AS product_id, {_string_field_sql("title")} AS title,
       {_string_field_sql("category")} AS category, {_string_field_sql("brand")} AS brand,
       {_number("price")}::DOUBLE AS price, {_number("rating")}::DOUBLE AS rating,
       CASE WHEN json_type(product, '$.tags') = 'ARRAY' THEN
           [tag ->> '$' FOR tag IN json_extract(product, '$.tags[*]') IF json_type(tag) = 'VARCHAR']
       END AS tags,
       count(DISTINCT fetch_id) OVER (PARTITION BY product_id) AS fetch_count
FROM {_products_sql()}
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY fetched_at DESC, fetch_id DESC, product_no DESC
) = 1
"""

IMAGE_DOWNLOAD_COUNTS = f"""
SELECT response_id, image_name,
       CASE WHEN json_type(reply) = 'OBJECT' THEN
           if(json_exists(reply, '$.pull_count'), reply ->> '$.pull_count', 'Not available')
       END AS downloads,
       json_type(reply) IS DISTINCT FROM 'OBJECT' AS failed
FROM (SELECT *, {_DOCUMENT} AS reply FROM registry_responses)
"""

IMAGE_DOWNLOAD_GROWTH = f"""
WITH days AS (
    SELECT image_name, fetched_at::DATE AS fetch_date,
           last(reading ORDER BY fetched_at, response_id) AS downloads
    FROM (SELECT *, {_integer_field_sql(f"({_DOCUMENT})", "pull_count")} AS reading FROM registry_responses)
    WHERE reading >= 0
    GROUP BY 1, 2
)
SELECT *, lag(fetch_date) OVER by_day AS previous_date,
       downloads - lag(downloads) OVER by_day AS download_change
FROM days
WINDOW by_day AS (PARTITION BY image_name ORDER BY fetch_date)
"""
