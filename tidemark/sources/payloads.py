"""Raw API payloads: validation, rejection reasons and parsing into rows.

Bodies are parsed with declared schemas.  Arrays are first read as arrays
of raw JSON text and each element is parsed on its own, so one malformed
element nulls only itself instead of the whole array.  Parsing stays inside
Spark's JSON expressions; nothing leaves the JVM.

Coin bodies hold ``prices``, ``market_caps`` and ``total_volumes``, each an
array of ``[epoch_ms, value]``.  Stock bodies hold ``historical``, an array
of records with ``date, open, high, low, close, adjClose, volume,
changePercent, label``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COIN_FIELDS = ("prices", "market_caps", "total_volumes")
COIN_BODY = "struct<prices: array<string>, market_caps: array<string>, total_volumes: array<string>>"
STOCK_BODY = "struct<historical: array<string>>"
STOCK_RECORD = (
    "struct<date: string, open: double, high: double, low: double, close: double, "
    "adjClose: double, volume: double, changePercent: double, label: string>"
)
ERROR_KEYS = ("error", "Error Message")


def is_json(body: Column) -> Column:
    """True when the body is valid JSON of any kind.

    Objects, the usual case, are validated by the streaming key reader,
    which has no size limit; other JSON values by the variant parser.
    """
    return object_keys(body).isNotNull() | (_alone(body) & F.try_parse_json(body).isNotNull())


def _alone(body: Column) -> Column:
    """True when nothing follows the first JSON value."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def object_keys(body: Column) -> Column:
    """Top-level keys when the body is one JSON object, else NULL.

    Text after the object and names or texts in single quotes make a body
    invalid.
    """
    strict = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_invalid"}
    invalid = F.from_json(body, "struct<prices: string, _invalid: string>", strict)["_invalid"]
    return F.when(_alone(body) & invalid.isNull(), F.json_object_keys(body))


def required_arrays(body: Column, feed: str) -> Column:
    """True when the body is one JSON object with every array that the feed needs.

    The body, which can hold a whole history, is parsed once: as the only item of
    an array, so nothing can follow it.
    """
    fields = COIN_FIELDS if feed == "coin" else ("historical",)
    kind = f"array<struct<{', '.join(f'{f}: array<string>' for f in fields)}>>"
    items = F.from_json(F.concat(F.lit("["), body, F.lit("]")), kind, {"allowSingleQuotes": "false"})
    present = F.forall(items, lambda x: F.forall(F.array(*[x[f].isNotNull() for f in fields]), lambda y: y))
    return F.coalesce((F.size(items) == 1) & present, F.lit(False))


def is_good(status: Column, body: Column, feed: str) -> Column:
    """HTTP 200 and a JSON object with the feed's required arrays, whatever else it holds."""
    return F.coalesce((status == F.lit(200)) & required_arrays(body, feed), F.lit(False))


def bad_reason(status: Column, body: Column) -> Column:
    """What is wrong with a payload that isn't good.

    The first that applies: http_error (status not 200), unparseable (NULL or
    invalid JSON), error_body (an ``error`` or ``Error Message`` key), missing_data
    (a required array absent or not an array; ``{}`` included).
    """
    has_error = F.coalesce(F.exists(object_keys(body), lambda k: k.isin(*ERROR_KEYS)), F.lit(False))
    return (
        F.when(status != F.lit(200), F.lit("http_error"))
        .when(body.isNull() | ~is_json(body), F.lit("unparseable"))
        .when(has_error, F.lit("error_body"))
        .otherwise(F.lit("missing_data"))
    )


def rejection_reason(status: Column, body: Column, feed: str) -> Column:
    """Why a payload can't be ingested (see ``bad_reason``), or NULL for a good one."""
    return F.when(~is_good(status, body, feed), bad_reason(status, body))


def latest_request(payloads: DataFrame, key: str) -> DataFrame:
    """Each key's latest request (greatest requested_at, then greatest fetch_id).

    The choice is made on the narrow (key, requested_at, fetch_id) columns,
    so bodies are never shuffled; the chosen ids then select whole rows
    through a join on fetch_id, whose small side has one row per key.
    """
    order = F.struct(F.col("requested_at"), F.col("fetch_id"))
    chosen = payloads.groupBy(key).agg(F.max_by("fetch_id", order).alias("fetch_id"))
    return payloads.join(chosen.select("fetch_id"), "fetch_id", "left_semi")


def _parseable() -> Column:
    return (F.col("http_status") == 200) & object_keys(F.col("body")).isNotNull()


def coin_points(payloads: DataFrame, checked: bool = False) -> DataFrame:
    """One row per element of each present coin array of parseable 200 payloads.

    Columns: fetch_id, asset, field, ordinal, unix_ms, value (plus
    requested_at).  Elements that are not two-item arrays give NULL
    unix_ms and value.  ``checked`` payloads are known to be good.
    """
    usable = payloads if checked else payloads.where(_parseable())
    parsed = F.from_json(F.col("body"), COIN_BODY)
    fields = F.array(*[F.struct(F.lit(f).alias("field"), parsed[f].alias("items")) for f in COIN_FIELDS])
    per_field = usable.select(
        "fetch_id", "asset", "requested_at", F.explode(fields).alias("_f")
    ).where(F.col("_f.items").isNotNull())
    elements = per_field.select(
        "fetch_id", "asset", "requested_at", F.col("_f.field").alias("field"),
        F.posexplode(F.col("_f.items")).alias("ordinal", "_item"),
    )
    # The time is read apart, so a value that is no number doesn't null it.
    texts, pair = F.from_json(F.col("_item"), "array<string>"), F.from_json(F.col("_item"), "array<double>")
    two = F.coalesce(F.size(texts) == 2, F.lit(False))
    return elements.select(
        "fetch_id", "asset", "requested_at", "field", F.col("ordinal").cast("int").alias("ordinal"),
        F.when(two, texts[0].try_cast("double").try_cast("bigint")).alias("unix_ms"),
        F.when(two, pair[1]).alias("value"),
    )


def coin_rows(points: DataFrame) -> DataFrame:
    """Per payload, one row per timestamp present in all three arrays.

    Within one array the first element of a repeated timestamp counts.
    Columns: fetch_id, asset, requested_at, unix_ms, price, market_cap, volume.
    """
    keyed = points.where(F.col("unix_ms").isNotNull())
    aggs = []
    for field, name in zip(COIN_FIELDS, ("price", "market_cap", "volume")):
        in_field = F.col("field") == F.lit(field)
        aggs.append(F.min_by(F.col("value"), F.when(in_field, F.col("ordinal"))).alias(name))
        aggs.append(F.count_if(in_field).alias(f"_n_{name}"))
    merged = keyed.groupBy("fetch_id", "asset", "requested_at", "unix_ms").agg(*aggs)
    complete = (F.col("_n_price") > 0) & (F.col("_n_market_cap") > 0) & (F.col("_n_volume") > 0)
    return merged.where(complete).select(
        "fetch_id", "asset", "requested_at", "unix_ms", "price", "market_cap", "volume"
    )


def stock_records(payloads: DataFrame, checked: bool = False) -> DataFrame:
    """One row per element of ``historical`` of parseable 200 payloads.

    Columns: fetch_id, symbol, requested_at, seq, date, open, high, low,
    close, adj_close, volume, change_percent, label.  Text fields are kept
    as given; numbers are NULL when absent or NULL.  ``checked`` payloads are
    known to be good.
    """
    usable = payloads if checked else payloads.where(_parseable())
    parsed = F.from_json(F.col("body"), STOCK_BODY)
    elements = usable.where(parsed["historical"].isNotNull()).select(
        "fetch_id", "symbol", "requested_at",
        F.posexplode(parsed["historical"]).alias("seq", "_item"),
    )
    rec = F.from_json(F.col("_item"), STOCK_RECORD)
    return elements.select(
        "fetch_id", "symbol", "requested_at", F.col("seq").cast("int").alias("seq"),
        rec["date"].alias("date"), rec["open"].alias("open"), rec["high"].alias("high"),
        rec["low"].alias("low"), rec["close"].alias("close"), rec["adjClose"].alias("adj_close"),
        rec["volume"].try_cast("bigint").alias("volume"), rec["changePercent"].alias("change_percent"),
        rec["label"].alias("label"),
    )
