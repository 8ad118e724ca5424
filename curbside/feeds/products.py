"""Process catalog pages: responses whose ``body`` is a JSON object with a ``products`` array.

Each object in the array is a product. A body that is null, invalid JSON or missing the array is
flagged as unreadable and yields no products. Key lookups match only a product's top-level keys.
"""

import json
import logging
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count_if,
    desc_nulls_last,
    exists,
    from_json,
    get,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    rint,
    size,
    struct,
    transform,
    try_divide,
    try_variant_get,
    when,
    zeroifnull,
)

from curbside.functions import json_values as J
from curbside.operators.projection import with_column_once
from curbside.operators.ranking import latest_per_key, add_row_index
from curbside.sinks.json_files import write_json_records
from curbside.sinks.tables import replace_table
from curbside.workspace import materialize

log = logging.getLogger(__name__)

# Placeholder for a missing product key. An explicit JSON null stays null.
MISSING_VALUE = "N/A"
PRICE_KEYS = ("brand", "price")
LARGE_PRICE_THRESHOLD = 1e14


def project_keys(
    pages: DataFrame, keys: Sequence[str], page_id: str = "fetch_id"
) -> DataFrame:
    """Return each product's page ID, position on the page (``product_no``) and ``keys`` as strings."""
    products = _filter_products(_explode_pages(pages, keys))
    return products.select(
        page_id, "product_no", *[_get_field_text(key).alias(key) for key in keys]
    )


def store_brand_prices(
    pages: DataFrame,
    table: str,
    keys: Sequence[str] = PRICE_KEYS,
    records_dir: str | None = None,
) -> DataFrame:
    """Overwrite ``table`` with the average price per brand, ranked in descending order.

    If ``records_dir`` (a new directory) is given, also write the products there as JSON, projected
    to ``keys``. Return the ``fetch_id`` of each unreadable page, found in the same pass as the prices.
    """
    if missing_keys := [key for key in PRICE_KEYS if key not in keys]:
        raise ValueError(f"The kept keys must include {' and '.join(missing_keys)}")
    if records_dir:
        write_json_records(project_keys(pages, keys), records_dir)

    unreadable_id = when(col("unreadable"), col("fetch_id")).alias("fetch_id")
    entries = _explode_pages(pages, ["brand"]).filter(
        "unreadable OR product IS NOT NULL"
    )
    price_stats = materialize(_aggregate_prices(entries, unreadable_id))

    sort_order = [desc_nulls_last("avg_price"), asc_nulls_last("brand")]
    ranked = add_row_index(price_stats.filter(isnull("fetch_id")), sort_order, "place")
    rank = (col("place") + 1).alias("price_rank")
    replace_table(ranked.select("brand", "avg_price", rank), table)

    unreadable_pages = price_stats.select("fetch_id").dropna()
    if count := unreadable_pages.count():
        log.warning("%d catalog page(s) could not be read", count)
    return unreadable_pages


def brand_prices(pages: DataFrame) -> DataFrame:
    """Compute product count, priced count and average price per brand. Supports streaming input."""
    return _aggregate_prices(_filter_products(_explode_pages(pages, ["brand"])))


def infer_key_types(pages: DataFrame) -> DataFrame:
    """Infer the type of each product key and count its non-null, null and missing values."""
    value = col("value")
    is_integer = (J.kind_of(value) == "number") & ~J.text_value(value).contains(".")
    json_type = when(is_integer, "integer").otherwise(J.kind_of(value))
    # Count each product once: on its first key, or on the null row emitted if it has no keys.
    type_counts = materialize(
        _filter_products(_explode_pages(pages))
        .select(posexplode_outer("product").alias("key_no", "key_name", "value"))
        .groupBy("key_name", json_type.alias("kind"))
        .agg(
            F.count("*").alias("uses"),
            count_if(zeroifnull("key_no") == 0).alias("products"),
        )
    )
    product_count = type_counts.agg(F.sum("products")).first()[0] or 0

    is_not_null = col("kind") != "null"
    observed_types = array_sort(collect_set(when(is_not_null, col("kind"))))
    inferred_type = (
        when(size(observed_types) == 0, "unknown")
        .when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["integer", "number"]), "number")
        .otherwise("mixed")
    )
    return (
        type_counts.dropna(subset="key_name")
        .groupBy("key_name")
        .agg(
            inferred_type.alias("inferred_type"),
            F.sum(when(is_not_null, col("uses")).otherwise(0)).alias("value_count"),
            F.sum(when(is_not_null, 0).otherwise(col("uses"))).alias("null_count"),
            (product_count - F.sum("uses")).alias("absent_count"),
        )
    )


def get_latest_products(pages: DataFrame) -> DataFrame:
    """Deduplicate products by integer ID, taking all typed fields from the latest record.

    Values of the wrong JSON type become null. ``fetch_count`` counts the pages containing the ID.
    """
    product = col("product")
    tags = transform(J.as_array(product["tags"]), lambda tag: J.string_value(tag))
    fields = {
        **{key: J.string_value(product[key]) for key in ("title", "category", "brand")},
        **{key: J.number_value(product[key]) for key in ("price", "rating")},
        "tags": array_compact(tags),
    }
    typed_products = _filter_products(_explode_pages(pages)).select(
        J.integer_value(product["id"]).alias("product_id"),
        "fetch_id",
        "fetched_at",
        "product_no",
        struct(*[value.alias(key) for key, value in fields.items()]).alias("version"),
    )
    products_with_id = typed_products.dropna(subset="product_id")
    return (
        latest_per_key(products_with_id, ["product_id", "fetch_id"], ["product_no"])
        .groupBy("product_id")
        .agg(
            max_by("version", struct("fetched_at", "fetch_id")).alias("latest"),
            F.count("*").alias("fetch_count"),
        )
        .select("product_id", "latest.*", "fetch_count")
    )


def extract_stock_records(pages: DataFrame) -> DataFrame:
    """Extract each product's ``price``, ``stock``, ``tags`` and ``maker``; null on type mismatch."""
    product = col("product")
    price = J.number_value(product["price"])
    stock = J.number_value(product["stock"])
    tags = transform(J.as_array(product["tags"]), lambda tag: J.string_value(tag))
    maker = J.as_map(product["maker"])
    brand = J.string_value(maker["brand"]).alias("brand")
    return _filter_products(_explode_pages(pages)).select(
        when(F.abs(price) < float("inf"), price).alias("price"),
        when(stock == rint(stock), stock.try_cast("int")).alias("stock"),
        array_compact(tags).alias("tags"),
        when(maker.isNotNull(), struct(brand)).alias("maker"),
    )


def keep_keys(body: str, keys: Sequence[str]) -> list[dict]:
    """Project a page's products to ``keys``. Intended as a ``map_documents`` callback.

    Raises if the page is unreadable or any array element is not an object.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    products = json.loads(body, parse_constant=reject_constant)["products"]
    if not isinstance(products, list):
        raise TypeError("products is not an array")
    defaults = dict.fromkeys(keys, MISSING_VALUE)
    return [
        defaults | {k: v for k, v in product.items() if k in defaults}
        for product in products
    ]


def _explode_pages(pages: DataFrame, text_keys: Sequence[str] = ()) -> DataFrame:
    """Explode pages into one row per array element, keeping one row for a page with no elements.

    ``product`` is null unless the element is an object. Variants do not preserve key order, so a
    page with nested JSON under any of ``text_keys`` is parsed again to put each product's JSON text
    in ``written``.
    """
    elements = try_variant_get(
        J.parse_document(col("body")), "$.products", "array<variant>"
    )
    parsed = with_column_once(
        pages, "product", transform(elements, lambda entry: J.as_map(entry))
    )

    def has_nested_json(product: Column) -> Column:
        return reduce(
            or_, [J.is_container(product[key]) for key in text_keys], lit(False)
        )

    json_strings = from_json("body", "products array<string>")["products"]
    raw_json = coalesce(when(exists("product", has_nested_json), json_strings), array())
    entries = posexplode_outer(arrays_zip("product", raw_json.alias("written")))
    page_columns = [name for name in pages.columns if name != "body"]
    # Add the flag before the explode; otherwise each row would carry a copy of its entire page.
    return (
        parsed.withColumn("unreadable", isnull("product"))
        .select(*page_columns, "unreadable", entries.alias("product_no", "entry"))
        .select(*page_columns, "unreadable", "product_no", "entry.*")
    )


def _filter_products(entries: DataFrame) -> DataFrame:
    return entries.filter(col("product").isNotNull())


def _get_field_text(key: str) -> Column:
    value = col("product")[key]
    raw_json = when(
        J.is_container(value), from_json("written", "map<string,string>")[key]
    )
    return when(value.isNull(), MISSING_VALUE).otherwise(
        coalesce(raw_json, J.text_value(value))
    )


def _aggregate_prices(products: DataFrame, *extra_group_keys: Column) -> DataFrame:
    """Aggregate prices by brand, summing as decimals so half-cent averages round away from zero."""
    price = col("product")["price"]
    price_columns = {
        "exact": J.number_value(price, "decimal(38,18)"),
        "price": J.number_value(price),
    }
    # Very large prices have no cent precision and could overflow a decimal, so sum them separately.
    is_large = F.abs("price") >= LARGE_PRICE_THRESHOLD
    priced_count = F.count("price")
    exact_part = try_divide(
        F.sum(when(is_large, 0).otherwise(col("exact"))), priced_count
    )
    large_part = try_divide(
        F.sum(when(is_large, col("price")).otherwise(0)), priced_count
    )
    mean = when(large_part == 0, F.round(exact_part, 2)).otherwise(
        F.round(exact_part + large_part, 2)
    )
    return (
        products.withColumns(price_columns)
        .groupBy(_get_field_text("brand").alias("brand"), *extra_group_keys)
        .agg(
            F.count("*").alias("product_count"),
            priced_count.alias("priced_count"),
            mean.alias("avg_price"),
        )
    )
