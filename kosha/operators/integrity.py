"""Integrity rules and maintenance of the dictionary tables as whole-table jobs.

Parquet enforces no keys or checks, so the rules a database would enforce on
write become operators: checks return the violating rows, and cascades
return new versions of the tables (inputs are never overwritten).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kosha import schemas
from kosha.functions.vectors import DEFAULT_DIM

VALID_STATUSES = ("pending", "enabled", "disabled")

# Columns that may not be null, per table.
REQUIRED = {
    "dict_entries": ["id", "guid", "content", "initial", "weight", "tokens", "lang", "tags", "phones", "notes", "status"],
    "dict_relations": ["id", "types", "tags", "notes", "status"],
    "dict_comments": ["id", "from_id", "comments"],
    "sense_vectors": ["id"],
}


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------
# Row rules
# ---------------------------------------------------------------------------


def row_rules(table: str, dim: int = DEFAULT_DIM) -> list[tuple[str, Column]]:
    """``(rule name, violated?)`` pairs for one table."""
    rules = [(f"not_null:{c}", F.col(c).isNull()) for c in REQUIRED[table]]
    if table == "dict_entries":
        rules += [
            ("content_empty", F.col("content") == F.lit("")),
            ("lang_empty", F.col("lang") == F.lit("")),
        ]
    if table in ("dict_entries", "dict_relations"):
        rules.append(("status_invalid", F.col("status").isNotNull() & ~F.col("status").isin(*VALID_STATUSES)))
    if table == "sense_vectors":
        rules.append(("dimension", F.col("embedding").isNotNull() & (F.size("embedding") != F.lit(dim))))
    return rules


def check_rows(tables: dict[str, DataFrame], dim: int = DEFAULT_DIM) -> DataFrame:
    """Every (table, row id, rule) a row breaks: ``source_table, row_id, rule``.

    One pass per table builds the array of broken rules and explodes it;
    rows breaking nothing never leave the scan.  Repeated identical rows
    report once.
    """
    frames = []
    for name, df in tables.items():
        rules = row_rules(name, dim)
        broken = F.filter(
            F.array(*[F.when(cond, F.lit(rule)) for rule, cond in rules]), lambda r: r.isNotNull()
        )
        first_col = df.columns[0]
        frames.append(
            df.select(F.col(first_col).cast("long").alias("row_id"), broken.alias("_broken"))
            .where(F.size("_broken") > 0)
            .select(F.lit(name).alias("source_table"), "row_id", F.explode("_broken").alias("rule"))
        )
    return _union_all(frames).distinct()


# ---------------------------------------------------------------------------
# Keys
# ---------------------------------------------------------------------------


def duplicate_keys(df: DataFrame, table: str, key_cols: list[str], key_name: str) -> DataFrame:
    """Key values held by two or more distinct rows.

    A cheap first pass counts raw rows per key (only the key is shuffled,
    with map-side combining); only keys seen twice go on to the exact count
    of distinct whole rows, so the full-row de-duplication touches a handful
    of rows instead of the table.
    """
    not_null = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols])
    keyed = df.where(not_null)
    suspects = keyed.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*key_cols)
    rows = keyed.join(suspects, key_cols, "left_semi").distinct()
    counted = rows.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    value = (
        F.col(key_cols[0]).cast("string")
        if len(key_cols) == 1
        else F.concat_ws(",", *[F.col(c).cast("string") for c in key_cols])
    )
    return counted.select(
        F.lit(table).alias("source_table"),
        F.lit(key_name).alias("key_name"),
        value.alias("key_value"),
        F.col("rows").cast("long").alias("rows"),
    )


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Primary keys, entry guids and relation endpoint pairs held twice."""
    checks = {
        "dict_entries": [(["id"], "id"), (["guid"], "guid")],
        "dict_relations": [(["id"], "id"), (["from_id", "to_id"], "from_id,to_id")],
        "dict_comments": [(["id"], "id")],
        "sense_vectors": [(["id"], "id")],
    }
    frames = []
    for name, keys in checks.items():
        if name in tables:
            for cols, key_name in keys:
                frames.append(duplicate_keys(tables[name], name, cols, key_name))
    return _union_all(frames)


# ---------------------------------------------------------------------------
# References
# ---------------------------------------------------------------------------

REFERENCES = [
    ("dict_relations", "from_id"),
    ("dict_relations", "to_id"),
    ("dict_comments", "from_id"),
    ("dict_comments", "to_id"),
    ("sense_vectors", "entry_id"),
]


def check_references(entries: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose non-null entry reference names no entry:
    ``source_table, source_column, row_id, missing_id`` (anti joins)."""
    ids = entries.select(F.col("id").alias("_eid")).where(F.col("_eid").isNotNull())
    frames = []
    for table, column in REFERENCES:
        if table not in tables:
            continue
        df = tables[table]
        first_col = df.columns[0]
        refs = df.select(F.col(first_col).alias("row_id"), F.col(column).alias("missing_id")).where(
            F.col("missing_id").isNotNull()
        )
        frames.append(
            refs.join(ids, refs["missing_id"] == ids["_eid"], "left_anti").select(
                F.lit(table).alias("source_table"), F.lit(column).alias("source_column"), "row_id", "missing_id"
            )
        )
    return _union_all(frames).distinct()


# ---------------------------------------------------------------------------
# Cascades
# ---------------------------------------------------------------------------


def cascade_delete(entries: DataFrame, relations: DataFrame, comments: DataFrame, doomed: DataFrame):
    """Delete entries ``doomed.id`` and every relation and comment touching them.

    Returns ``(removed, new_entries, new_relations, new_comments)`` where
    ``removed`` lists ``source_table, row_id``.  Vectors are not touched.
    """
    d = doomed.select(F.col("id").alias("_did")).where(F.col("_did").isNotNull()).distinct()

    def removed_rows(df: DataFrame, cols: list[str]) -> DataFrame:
        hit = [df.join(d, df[c] == d["_did"], "left_semi").select(df.columns[0]) for c in cols]
        return _union_all(hit)

    gone_e = removed_rows(entries, ["id"])
    gone_r = removed_rows(relations, ["from_id", "to_id"])
    gone_c = removed_rows(comments, ["from_id", "to_id"])
    removed = _union_all(
        [
            gone_e.select(F.lit("dict_entries").alias("source_table"), F.col("id").alias("row_id")),
            gone_r.select(F.lit("dict_relations").alias("source_table"), F.col("id").alias("row_id")),
            gone_c.select(F.lit("dict_comments").alias("source_table"), F.col("id").alias("row_id")),
        ]
    ).distinct()

    def keep(df: DataFrame, cols: list[str]) -> DataFrame:
        out = df
        for c in cols:
            out = out.join(d, out[c] == d["_did"], "left_anti")
        return out

    return removed, keep(entries, ["id"]), keep(relations, ["from_id", "to_id"]), keep(comments, ["from_id", "to_id"])


def cascade_rekey(entries: DataFrame, relations: DataFrame, comments: DataFrame, mapping: DataFrame):
    """Change entry ids by ``mapping(old_id, new_id)`` and carry the change
    into relation and comment ends.

    Returns ``(changes, new_entries, new_relations, new_comments)``;
    ``changes`` lists ``source_table, row_id, column_name, old_id, new_id``.
    """
    m = mapping.select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new")).distinct()
    change_frames = []

    def remap(df: DataFrame, table: str, cols: list[str]) -> DataFrame:
        first_col = df.columns[0]
        row_id = F.col(first_col)
        for c in cols:
            hit = df.join(m, df[c] == m["_old"], "inner")
            change_frames.append(
                hit.select(
                    F.lit(table).alias("source_table"),
                    row_id.alias("row_id"),
                    F.lit(c).alias("column_name"),
                    F.col("_old").alias("old_id"),
                    F.col("_new").alias("new_id"),
                )
            )
        out = df
        for c in cols:
            mc = m.select(F.col("_old").alias(f"_old_{c}"), F.col("_new").alias(f"_new_{c}"))
            out = (
                out.join(mc, out[c] == mc[f"_old_{c}"], "left")
                .withColumn(c, F.coalesce(F.col(f"_new_{c}"), F.col(c)))
                .drop(f"_old_{c}", f"_new_{c}")
            )
        return out.select(*df.columns)

    new_e = remap(entries, "dict_entries", ["id"])
    new_r = remap(relations, "dict_relations", ["from_id", "to_id"])
    new_c = remap(comments, "dict_comments", ["from_id", "to_id"])
    return _union_all(change_frames).distinct(), new_e, new_r, new_c


# ---------------------------------------------------------------------------
# Defaults and ids
# ---------------------------------------------------------------------------


def apply_defaults(rows: DataFrame) -> DataFrame:
    """Fill the entries columns ``rows`` lacks with the schema's defaults.

    Absent columns only: a random version-4 guid per row, empty text and
    arrays, weight 0, status ``enabled`` and the run time for both
    timestamps.  Present columns (nulls included) are copied.  Random and
    time values must be written once and read back to stay fixed.
    """
    defaults = {
        "guid": F.expr("uuid()"),
        "content": F.lit(""),
        "initial": F.lit(""),
        "weight": F.lit(0).cast(schemas.WEIGHT),
        "tokens": F.array().cast("array<string>"),
        "lang": F.lit(""),
        "tags": F.array().cast("array<string>"),
        "phones": F.array().cast("array<string>"),
        "notes": F.lit(""),
        "status": F.lit("enabled"),
        "created_at": F.current_timestamp(),
        "updated_at": F.current_timestamp(),
    }
    present = set(rows.columns)
    out = []
    for field in schemas.ENTRIES.fields:
        if field.name in present:
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            out.append(defaults[field.name].cast(field.dataType).alias(field.name))
    return rows.select(*out)


def assign_ids(keys: DataFrame, key_cols: list[str], start_after: int, buckets: int | None = None) -> DataFrame:
    """Gap-free new ids ``start_after + 1 ..`` for the distinct ``key_cols`` rows.

    Rows are spread over hash buckets, numbered within their bucket, and
    offset by the sizes of the buckets before them (a table of ``buckets``
    rows), so no task numbers more than one bucket.  The result depends only
    on the keys, so a recomputed task reproduces its ids.
    """
    spark = keys.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = keys.select(*key_cols).distinct()
    bucketed = distinct.withColumn("_bucket", F.pmod(F.xxhash64(*key_cols), F.lit(n)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*key_cols))
    )
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_bucket").select(
        *key_cols, (F.lit(int(start_after)) + F.col("_offset") + F.col("_local")).cast("long").alias("id")
    )


# ---------------------------------------------------------------------------
# Loading with quarantine
# ---------------------------------------------------------------------------


def judge_rows(df: DataFrame, table: str, dim: int = DEFAULT_DIM) -> DataFrame:
    """Distinct rows with ``reason``: 'row' where a row rule is broken, else null."""
    broken = reduce(lambda a, b: a | b, [F.coalesce(rule, F.lit(False)) for _, rule in row_rules(table, dim)])
    return df.distinct().withColumn("reason", F.when(broken, F.lit("row")))


def judge_references(judged: DataFrame, entries: DataFrame, columns: tuple[str, ...] = ("from_id", "to_id")) -> DataFrame:
    """Give sound rows the reason 'reference' if they name an entry that ``entries`` lacks."""
    ids = entries.select(F.col("id").alias("_id")).distinct()
    for column in columns:
        known = ids.select(F.col("_id").alias("_known"))
        missing = F.col(column).isNotNull() & F.col("_known").isNull()
        judged = (
            judged.join(known, F.col(column) == F.col("_known"), "left")
            .withColumn("reason", F.coalesce("reason", F.when(missing, F.lit("reference"))))
            .drop("_known")
        )
    return judged


def judge_duplicates(judged: DataFrame, key: list[str]) -> DataFrame:
    """Give sound rows the reason 'duplicate' if a sound row with a smaller id holds the same key.

    Keys with a null part never collide.
    """
    first = judged.where(F.col("reason").isNull()).groupBy(*key).agg(F.min("id").alias("_first"))
    return (
        judged.join(first, key, "left")
        .withColumn("reason", F.coalesce("reason", F.when(F.col("id") > F.col("_first"), F.lit("duplicate"))))
        .select(*judged.columns)
    )
