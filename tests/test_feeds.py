import json
import re
from datetime import date

import pytest

from curbside.feeds import products, queries, registry
from curbside.plans.stored_sql import read_by_extension
from curbside.sinks.json_files import write_json_arrays
from curbside.sinks.tables import read_table
from tests.awkward_rows import PAGES
from tests.builders import at, make_dataframe
from tests.support import assert_rows_equal, duck, get_query_plan


def make_pages_df(spark, *bodies):
    payloads = [
        json.dumps({"products": body}) if isinstance(body, list) else body
        for body in bodies
    ]
    return make_dataframe(
        spark,
        "product_pages",
        [(i, at("2025-01-01"), payload) for i, payload in enumerate(payloads)],
    )


def test_project_keys_distinguishes_missing_keys_from_nulls(spark):
    pages_df = make_pages_df(
        spark, [{"a.b": "x", "maker": {"z": 1, "a.b": "y"}}, 7, {"a.b": None}]
    )
    expected = [(0, 0, "x", '{"z":1,"a.b":"y"}'), (0, 2, None, "N/A")]
    assert_rows_equal(products.project_keys(pages_df, ["a.b", "maker"]), expected)


def test_brand_prices_rounds_half_away_from_zero_and_reports_malformed_pages(
    spark, namespace
):
    prices = {
        "up": [1.0, 1.01],
        "down": [-1.0, -1.01],
        "huge": [1e30, 3e30],
        "text": ["12"],
    }
    items = [
        {"brand": brand, "price": price} for brand in prices for price in prices[brand]
    ]
    table = f"{namespace}.prices"

    # The last two bodies are synthetic and intentionally invalid.
    unreadable_df = products.store_brand_prices(
        make_pages_df(spark, items, [], "{", None), table
    )

    expected = [
        ("huge", 2e30, 1),
        ("up", 1.01, 2),
        ("down", -1.01, 3),
        ("text", None, 4),
    ]
    assert_rows_equal(read_table(spark, table), expected)
    assert_rows_equal(unreadable_df, [(2,), (3,)])


def test_brand_prices_preserves_precision_with_extreme_values(spark):
    items = [{"price": price} for price in (1e25, 2.0, 2.02, -1e25)]
    assert_rows_equal(
        products.brand_prices(make_pages_df(spark, items)), [("N/A", 4, 4, 1.01)]
    )


def test_large_json_numbers_retain_full_precision(spark):
    digits_41 = "1234567890" * 4 + "1"
    digits_1001 = "7" * 1001
    values = [
        digits_41,
        f"-{digits_41}.50",
        f"{digits_1001}.0",
        f'"x \\" {digits_41}"',
        f"[{digits_1001}]",
    ]
    body = (
        '{"products": [' + ",".join(f'{{"price": {value}}}' for value in values) + "]}"
    )
    prices_df = products.project_keys(make_pages_df(spark, body), ["price"]).select(
        "product_no", "price"
    )
    assert_rows_equal(
        prices_df,
        enumerate(
            [
                digits_41,
                f"-{digits_41}.5",
                digits_1001,
                f'x " {digits_41}',
                f"[{digits_1001}]",
            ]
        ),
    )

    bodies = [
        f'{{"pull_count": {digits_1001}}}',
        f'{{"a":{digits_1001},"pull_count":"x"}}',
        f"{{{digits_41}:1}}",
    ]
    responses = [
        (i, "image", at("2025-01-01"), payload) for i, payload in enumerate(bodies)
    ]
    counts_df = registry.extract_download_counts(
        make_dataframe(spark, "registry_responses", responses)
    )
    assert_rows_equal(
        counts_df.drop("image_name"),
        [(0, digits_1001, False), (1, "x", False), (2, None, True)],
    )


def test_json_array_files_are_read_back_with_inferred_schema(spark, tmp_path):
    items = [
        {
            "price": 2,
            "stock": 3.0,
            "tags": ["a", 1],
            "maker": {"brand": "A", "since": 1},
        },
        {"price": "2", "stock": 2**31, "tags": "a", "maker": {"brand": 1}},
    ]
    output_dir = tmp_path / "products.json"
    write_json_arrays(
        products.extract_stock_records(make_pages_df(spark, items)).repartition(3),
        str(output_dir),
    )
    records_df = read_by_extension(spark, str(output_dir))

    assert (
        sum(len(json.loads(file.read_text())) for file in output_dir.glob("part-*"))
        == 2
    )
    dtypes = [dtype for _, dtype in records_df.dtypes]
    assert dtypes == ["struct<brand:string>", "double", "bigint", "array<string>"]
    expected = [("A", 2.0, 3, ["a"]), (None, None, None, None)]
    assert_rows_equal(
        records_df.select("maker.brand", "price", "stock", "tags"), expected
    )


def test_brand_prices_raises_when_required_key_is_not_selected(spark):
    with pytest.raises(ValueError, match="price"):
        products.store_brand_prices(
            make_pages_df(spark), "unused", keys=["brand", "title"]
        )


def test_response_body_is_parsed_once(spark, small_data):
    assert (
        get_query_plan(queries.image_download_growth(spark, small_data)).count(
            "parseJson"
        )
        == 1
    )


def test_exploded_product_rows_exclude_page_body(spark):
    plan = get_query_plan(
        products._explode_pages(make_pages_df(spark, [{}]), ["brand"])
    )
    (passthrough_columns,) = re.findall(
        r"Arguments: posexplode\(.*\), \[(.*?)\], true", plan
    )
    assert re.findall(r"(\w+)#", passthrough_columns) == [
        "fetch_id",
        "fetched_at",
        "unreadable",
    ]


def test_download_growth_skips_days_without_data(spark, awkward_data):
    growth_df = queries.image_download_growth(spark, awkward_data).drop("image_name")
    jan_1, jan_3, jan_5 = (date(2025, 1, day) for day in (1, 3, 5))
    assert_rows_equal(
        growth_df,
        [
            (jan_1, 12, None, None),
            (jan_3, 9 * 10**9, jan_1, 9 * 10**9 - 12),
            (jan_5, 7, jan_3, 7 - 9 * 10**9),
        ],
    )


@pytest.mark.parametrize("data_dir", ["medium_data", "awkward_data"], indirect=True)
def test_user_code_projects_selected_keys_from_valid_pages(spark, data_dir):
    def get_expected_records(body):
        try:
            items = json.loads(body)["products"]
        except (TypeError, ValueError, KeyError):
            return None
        if isinstance(items, list) and all(
            isinstance(product, dict) for product in items
        ):
            return [
                {key: {key: "N/A", **product}[key] for key in ("title", "price")}
                for product in items
            ]
        return None

    bodies = dict(
        duck(data_dir).sql("SELECT fetch_id, body FROM product_pages").fetchall()
    )
    results_df = queries.transform_with_user_code(spark, data_dir)
    for fetch_id, failed, count, result in results_df.collect():
        records = get_expected_records(bodies.pop(fetch_id))
        expected = (
            (True, None, None) if records is None else (False, len(records), records)
        )
        assert (failed, count, result and json.loads(result)) == expected
    assert not bodies


def test_keep_keys_raises_on_non_object_product():
    with pytest.raises(AttributeError):
        products.keep_keys(PAGES[0], ["title"])
