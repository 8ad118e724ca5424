"""Entry points that run the JSON jobs on a data directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from curbside.feeds import products, registry
from curbside.operators.user_code import map_documents
from curbside.plans.stored_sql import store_sql
from curbside.sinks.json_files import write_json_arrays, write_json_records
from curbside.sinks.tables import read_table, store
from curbside.sources.datasets import read_dataset
from curbside.sources.downloads import fetch_documents, read_recorded_responses
from curbside.workspace import new_dir_path, create_namespace


def brand_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the average price per brand, ranked in descending order."""
    table = f"{create_namespace(spark)}.brand_avg_price"
    products.store_brand_prices(_read_product_pages(spark, data_dir), table)
    return read_table(spark, table)


def project_product_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each product's brand, price and category to JSON files and return the records."""
    records = products.project_keys(
        _read_product_pages(spark, data_dir), ["brand", "price", "category"]
    )
    return write_json_records(records, new_dir_path(spark, "products"))


def project_downloaded_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title and price of each product in the download host's JSON files."""
    responses = read_recorded_responses(spark, data_dir, ending=".json")
    pages = fetch_documents(responses, new_dir_path(spark, "landing"))
    return products.project_keys(pages, ["title", "price"], page_id="uri")


def store_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query projected JSON files for product and brand counts per category, and save the result."""
    records = products.project_keys(
        _read_product_pages(spark, data_dir), ["category", "brand"]
    )
    statement = """
        SELECT category, count(*) AS product_count, count(DISTINCT brand) AS brand_count
        FROM {products}
        GROUP BY category
    """
    inputs = {"products": write_json_records(records, new_dir_path(spark, "products"))}
    return store_sql(
        spark, statement, inputs, f"{create_namespace(spark)}.category_sizes"
    )


def query_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query JSON files with an inferred schema for stock and prices per tag, and save the result."""
    records = products.extract_stock_records(_read_product_pages(spark, data_dir))
    json_path = f"{new_dir_path(spark, 'products')}.json"
    write_json_arrays(records, json_path)
    statement = """
        SELECT tag, count(*) AS product_count, count(DISTINCT maker.brand) AS maker_count,
               sum(stock) AS total_stock, avg(price) AS avg_price
        FROM {products} LATERAL VIEW OUTER explode(array_distinct(tags)) AS tag
        GROUP BY tag
    """
    table = f"{create_namespace(spark)}.tag_summary"
    return store_sql(
        spark, statement, {"products": json_path}, table, unset=records.schema
    )


def product_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type of each product key, with its null and missing counts."""
    return products.infer_key_types(_read_product_pages(spark, data_dir))


def product_catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return a typed snapshot of each product's latest version."""
    latest = products.get_latest_products(_read_product_pages(spark, data_dir))
    return store(latest, f"{create_namespace(spark)}.products")


def transform_with_user_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each page to titles and prices with a Python function, and save the results."""
    pages = _read_product_pages(spark, data_dir).select("fetch_id", "body")
    results = map_documents(pages, products.keep_keys, keys=["title", "price"])
    return store(results, f"{create_namespace(spark)}.transformed_pages").drop("error")


def image_download_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the download count from each registry response."""
    return registry.extract_download_counts(
        read_dataset(spark, data_dir, "registry_responses")
    )


def image_download_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each image's cumulative downloads by day and the change between readings."""
    return registry.compute_daily_downloads(
        read_dataset(spark, data_dir, "registry_responses")
    )


def _read_product_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "product_pages")
