"""Cart transformations: JSON encoding and decoding, add-to-cart event processing and catalog price lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import variants
from stockroom.functions.numbers import floor_div
from stockroom.functions.planning import once
from stockroom.operators.joins import lookup_join
from stockroom.operators.ordering import Ordering, Lag

LINE_COLUMNS = ("product_id", "name", "price")


def decode_carts(stored_df: DataFrame) -> DataFrame:
    """Explode the JSON in ``cart`` into one row per line. A cart with no lines gets one row with a null ``line_no``.

    ``status`` is ok, empty or malformed. A SQL null (the browser saved nothing) or a JSON null is an
    empty cart. Any other text that isn't a complete array is malformed, and is preserved in ``cart``.
    Every array element becomes a line, even if its fields can't be parsed. Lines of a paginated cart
    are numbered from ``first_line``.
    """
    cart_json, value, index, element = map(F.col, ("cart", "value", "index", "element"))
    line_offset = (
        F.col("first_line") - 1 if "first_line" in stored_df.columns else F.lit(0)
    )
    parsed_df = stored_df.select(
        "cart_id",
        cart_json,
        line_offset.alias("skipped"),
        once(variants.parse(cart_json)).alias("value"),
    )
    elements = F.when(
        cart_json.isNull() | F.is_variant_null(value), F.array()
    ).otherwise(variants.elements(value))
    is_malformed = F.col("elements").isNull()
    exploded_df = parsed_df.withColumn("elements", elements).select(
        "cart_id",
        "skipped",
        is_malformed.alias("is_malformed"),
        F.when(is_malformed, cart_json).alias("cart"),
        F.posexplode_outer("elements").alias("index", "element"),
    )
    status = (
        F.when(F.col("is_malformed"), "malformed")
        .when(index.isNull(), "empty")
        .otherwise("ok")
    )
    return exploded_df.select(
        "cart_id",
        status.alias("status"),
        (F.col("skipped") + index + 1).cast("int").alias("line_no"),
        variants.as_label(variants.field(element, "id")).alias("product_id"),
        variants.as_string(variants.field(element, "name")).alias("name"),
        variants.as_price(variants.field(element, "price")).alias("price"),
        "cart",
    )


def cart_lines(decoded_df: DataFrame) -> DataFrame:
    """Return only the line items of decoded carts."""
    return decoded_df.filter(F.col("line_no").isNotNull()).select(
        "cart_id", "line_no", *LINE_COLUMNS
    )


def malformed_carts(decoded_df: DataFrame) -> DataFrame:
    """Return the carts that failed to parse, with their raw text."""
    return decoded_df.filter(F.col("status") == "malformed").select("cart_id", "cart")


def decode_cart_lines(stored_df: DataFrame) -> DataFrame:
    """Decode stored carts and return their line items, skipping malformed carts."""
    return cart_lines(decode_carts(stored_df))


def encode_carts(
    carts_df: DataFrame, lines_df: DataFrame, page_lines: int | None = None
) -> DataFrame:
    """Serialize numbered lines into one row (cart_id, cart) per cart, where ``cart`` is a JSON array in line order.

    Every ``cart_id`` in ``carts_df`` gets a row, with ``[]`` if it has no lines. Each row must fit in
    task memory. For carts that might not, such as a kiosk's, set ``page_lines`` to paginate them into
    rows of at most that many lines, each with its starting line number in ``first_line``.
    """
    line_struct = F.struct(F.col("product_id").alias("id"), "name", "price")
    first_line = (
        floor_div(F.col("line_no") - 1, page_lines) * page_lines + 1
        if page_lines
        else F.lit(1)
    )
    entries_df = lines_df.select(
        "cart_id",
        first_line.cast("int").alias("first_line"),
        F.struct("line_no", line_struct.alias("line")).alias("entry"),
    )
    first_pages_df = carts_df.select("cart_id", F.lit(1).alias("first_line"))
    sorted_lines = F.sort_array(F.collect_list("entry"))["line"]
    pages_df = (
        entries_df.unionByName(first_pages_df, allowMissingColumns=True)
        .groupBy("cart_id", "first_line")
        .agg(F.to_json(sorted_lines, {"ignoreNullFields": "false"}).alias("cart"))
    )
    return pages_df if page_lines else pages_df.drop("first_line")


def distinct_adds(adds_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate add events (redeliveries are identical rows). If given, only ``columns`` and ``add_id`` are kept."""
    return adds_df.select(
        "add_id", *(columns or ("cart_id", "product_id", "added_at"))
    ).distinct()


def cart_add_ordering(adds_df: DataFrame, key: str) -> Ordering:
    """Return the chronological ordering of add events within each ``key`` (cart or product)."""
    return Ordering.sample(adds_df, key, ["added_at", "add_id"])


def get_product_transitions(adds_df: DataFrame) -> DataFrame:
    """Return add events whose product differs from the cart's preceding add, with that product as ``previous``."""
    product_id = F.col("product_id")
    lagged_df = cart_add_ordering(adds_df, "cart_id").with_columns(
        distinct_adds(adds_df), previous=Lag(product_id)
    )
    return lagged_df.filter(F.col("previous") != product_id)


def join_catalog(
    df: DataFrame, products_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the catalog's ``name`` and ``price`` on ``product_id``. A left join also adds a ``listed`` flag."""
    catalog_df = products_df.select(
        F.col("_id").alias("product_id"), "name", "price", F.lit(True).alias("listed")
    )
    joined_df = lookup_join(df, catalog_df, ["product_id"], how)
    if how != "left":
        return joined_df.drop("listed")
    return joined_df.withColumn("listed", F.col("listed").isNotNull())


def baskets(adds_df: DataFrame) -> DataFrame:
    """Return each cart's distinct products as (basket, item), including products missing from the catalog."""
    valid_adds_df = adds_df.filter(F.col("product_id") != "")
    return valid_adds_df.select(
        F.col("cart_id").alias("basket"), F.col("product_id").alias("item")
    ).distinct()
