"""Official statistics landed as OData payloads.

A payload is one response of the statistics service: a JSON envelope whose
``value`` array holds the records of one dataset page.  ``read_odata`` turns
payloads into one row per record with the record as a ``map<string,string>``
of its fields' JSON texts; the other functions read fields out of that map.
Failed, empty and error responses simply contribute no records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SOURCE_LABEL = "cbs_official"

_ENVELOPE = "struct<value: array<string>>"
_RECORD = "map<string,string>"

# A bare NaN token where a JSON value is expected (the service writes it for
# missing numbers); read as JSON null.
_BARE_NAN = r"(:\s*)NaN(\s*[,}\]])"


def _json_number_text(v: Column) -> Column:
    """Plain JSON number text: Spark prints large doubles as 1.33967E7; undo that."""
    is_exp = v.rlike(r"^-?[0-9]+(\.[0-9]+)?E-?[0-9]+$")
    plain = F.regexp_replace(
        F.regexp_replace(v.try_cast("decimal(38,12)").cast("string"), r"0+$", ""), r"\.$", ".0")
    return F.when(is_exp, plain).otherwise(v)


def record_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of ``value`` with its position and raw JSON text."""
    body = F.regexp_replace(F.col("body"), _BARE_NAN, "$1null$2")
    parsed = payloads.select(
        "dataset_key", F.col("dataset_id").alias("cbs_dataset_id"), "collected_at",
        F.from_json(body, _ENVELOPE)["value"].alias("value"))
    return parsed.select(
        "dataset_key", "cbs_dataset_id", "collected_at",
        F.posexplode("value").alias("position", "element"))


def read_odata(payloads: DataFrame, top: int | None = None,
               select: list[str] | None = None) -> DataFrame:
    """Records of landed payloads, one row per element of the ``value`` array.

    ``record`` maps field names to their JSON text: strings without quotes and
    with blanks kept, numbers as written, JSON null (or a bare NaN) as NULL.
    ``top`` keeps only the first ``top`` records of each payload and
    ``select`` only the named fields of each record, as the service's
    ``$top`` and ``$select`` options would.
    """
    elements = record_elements(payloads)
    if top is not None:
        elements = elements.filter(F.col("position") < top)
    record = F.from_json("element", _RECORD)
    if select is not None:
        wanted = F.array(*[F.lit(f) for f in select])
        record = F.map_filter(record, lambda k, v: F.array_contains(wanted, k))
    return elements.select(
        "dataset_key", "cbs_dataset_id", F.col("position").cast("int").alias("position"),
        F.transform_values(record, lambda k, v: _json_number_text(v)).alias("record"),
        F.lit(SOURCE_LABEL).alias("source"), "collected_at")


def field(name: str) -> Column:
    return F.col("record")[name]


def trimmed(name: str) -> Column:
    return F.trim(field(name))


def number(name: str) -> Column:
    """A numeric field as double; NULL for '.', NaN, NULL or text that is no number."""
    d = F.trim(field(name)).try_cast("double")
    return F.when(~F.isnan(d), d)


def whole_number(name: str) -> Column:
    d = number(name)
    return F.when(d.isNotNull(), d.cast("bigint"))


def regional_price_stats(records: DataFrame, regions: list[str] | None = None,
                         dataset_key: str = "house_prices") -> DataFrame:
    """House-price statistics per region and period from the house-price records.

    Region codes and periods are trimmed; ``year`` is the period's first four
    digits and ``month`` the two digits after 'MM' of a monthly period.
    """
    period = trimmed("Perioden")
    out = records.filter(F.col("dataset_key") == dataset_key).select(
        trimmed("RegioS").alias("region"),
        period.alias("period"),
        F.substring(period, 1, 4).try_cast("int").alias("year"),
        F.when(period.rlike("^[0-9]{4}MM"), F.substring(period, 7, 2).try_cast("int"))
        .alias("month"),
        whole_number("GemiddeldeVerkoopprijs_1").alias("avg_sale_price"),
        whole_number("AantalVerkopen_2").alias("transaction_count"),
        "collected_at")
    if regions is not None:
        out = out.filter(F.col("region").isin(list(regions)))
    return out


def regional_price_pairs(records: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """The two-column house-price view: region and average price, 'Unknown' for absent fields."""
    stats = regional_price_stats(records, regions)
    return stats.select(F.coalesce("region", F.lit("Unknown")).alias("region"),
                        F.coalesce(F.col("avg_sale_price").cast("string"), F.lit("Unknown"))
                        .alias("avg_sale_price"))


def first_non_empty(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """The primary source when it has any row, else the fallback; ``used`` says which.

    The emptiness test reads at most one row of the primary source.
    """
    if primary.limit(1).count() > 0:
        return primary.withColumn("used", F.lit("primary"))
    return fallback.withColumn("used", F.lit("fallback"))


def collection_stats(records: DataFrame) -> DataFrame:
    """Totals per dataset and overall (dataset_key NULL): records, datasets, regions, periods, mean price."""
    prepared = records.select(
        "dataset_key", "cbs_dataset_id",
        trimmed("RegioS").alias("region"), trimmed("Perioden").alias("period"),
        number("GemiddeldeVerkoopprijs_1").alias("price"))
    return prepared.rollup("dataset_key").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("cbs_dataset_id").alias("datasets"),
        F.count_distinct("region").alias("regions"),
        F.count_distinct("period").alias("periods"),
        F.avg("price").alias("avg_sale_price"))


def _name_has(name: Column, *parts: str) -> Column:
    low = F.lower(name)
    cond = F.lit(False)
    for p in parts:
        cond = cond | low.contains(p)
    return cond


def profile_datasets(records: DataFrame) -> DataFrame:
    """Per dataset: record count, sorted field names, and the price and region fields by name."""
    counts = records.groupBy("dataset_key").agg(F.count(F.lit(1)).alias("records"))
    names = (records.select("dataset_key", F.explode(F.map_keys("record")).alias("name"))
             .distinct()
             .groupBy("dataset_key").agg(F.sort_array(F.collect_list("name")).alias("columns")))
    return counts.join(names, "dataset_key", "left").select(
        "dataset_key", F.col("records").cast("bigint"),
        F.coalesce("columns", F.array().cast("array<string>")).alias("columns")).select(
        "dataset_key", "records", "columns",
        F.filter("columns", lambda c: _name_has(c, "prijs", "price"))
        .alias("price_columns"),
        F.filter("columns", lambda c: _name_has(c, "regio", "region"))
        .alias("region_columns"))


def _stripped_text(v: Column) -> Column:
    """A field value as stripped text; numbers in shortest plain form; NaN/empty/'nan' as NULL."""
    s = F.trim(v)
    is_num = s.rlike(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")
    num = F.regexp_replace(
        F.regexp_replace(s.try_cast("decimal(38,12)").cast("string"), r"(\.[0-9]*?)0+$", "$1"),
        r"\.$", "")
    out = F.when(is_num & s.contains("."), num).when(
        is_num & s.rlike("[eE]"), num).otherwise(s)
    return F.when(s.isNull() | (s == "") | (F.lower(s) == "nan"), F.lit(None)).otherwise(out)


# Order in which the statistics datasets are collected; fields of the flat
# table follow this order, then their order within the records.
DATASET_ORDER = ["house_prices", "sales_volumes", "demographics", "construction"]


def field_names(records: DataFrame) -> list[str]:
    """Distinct field names in order of first appearance (dataset order, then record order).

    A small set (one entry per field name), computed by Spark.
    """
    rank = F.lit(len(DATASET_ORDER))
    for i, key in reversed(list(enumerate(DATASET_ORDER))):
        rank = F.when(F.col("dataset_key") == key, F.lit(i)).otherwise(rank)
    fields = records.select(rank.alias("d"), F.posexplode(F.map_keys("record")).alias("p", "name"))
    rows = (fields.groupBy("name").agg(F.min(F.struct("d", "p")).alias("o"))
            .orderBy("o", "name").collect())
    return [r["name"] for r in rows]


def flatten_stats(records: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Stack all datasets into one wide table of stripped text values with provenance.

    Every field ``f`` becomes column ``cbs_f`` (NULL where a record lacks it).
    The field set is data dependent; it is taken from the records unless given.
    """
    names = field_names(records) if names is None else names
    return records.select(
        F.col("dataset_key").alias("dataset_source"), "cbs_dataset_id", "source", "collected_at",
        *[_stripped_text(field(n)).alias(f"cbs_{n}") for n in names])


def sample_per_dataset(payloads: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` records of each dataset as JSON text.

    Records are ordered by collection time, dataset id and position; a
    per-dataset top-n keeps only ``n`` rows per dataset in each task.
    """
    from pyspark.sql import Window
    elements = record_elements(payloads)
    w = Window.partitionBy("dataset_key").orderBy("collected_at", "cbs_dataset_id", "position")
    ranked = elements.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select("dataset_key", F.col("rank").cast("int"),
                         F.col("element").alias("record_json"))


# Housing keywords of the wide catalog search.
HOUSING_KEYWORDS = ["huis", "woning", "house", "price", "verkoop", "vastgoed", "real estate",
                    "koop", "woningmarkt", "prijzen", "transacties", "bouw"]

# Housing keywords of the narrow, name-only catalog search.
NAME_KEYWORDS = ["huis", "woning", "house", "price", "verkoop"]


def filter_catalog(catalog: DataFrame, keywords=None, fields=("name", "title", "description"),
                   columns=None) -> DataFrame:
    """Catalog entries whose lower-cased fields (joined by spaces) contain any keyword."""
    keywords = HOUSING_KEYWORDS if keywords is None else keywords
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(f), F.lit("")) for f in fields]))
    cond = F.lit(False)
    for k in keywords:
        cond = cond | text.contains(k.lower())
    out = catalog.filter(cond)
    columns = columns or [("name", "id"), ("title", "title"), ("description", "description"),
                          ("Modified", "updated"), ("url", "url")]
    return out.select(*[F.col(src).alias(dst) for src, dst in columns])


def filter_catalog_by_name(catalog: DataFrame, keywords=None) -> DataFrame:
    """Narrow catalog search on the dataset name alone."""
    return filter_catalog(catalog, NAME_KEYWORDS if keywords is None else keywords, ("name",),
                          [("name", "id"), ("title", "title"), ("description", "description")])
