"""Vector CSV dumps: writing, reading, validating and loading into the vector table.

A dump line holds an entry id, a vector as text (``[0.1, -2e-05, ...]``) and,
in three-column files, the fragment text.  Validation and parsing are JVM
expressions (regular expressions and casts); rejected lines go to a
quarantine table with the rule they failed, and loading carries on.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kosha.operators.ranking import ordinal_by_buckets
from kosha.session import reliable_checkpoint

# Characters a dump vector may hold between its brackets.  Over these
# characters Java's decimal float syntax is exactly "finite decimal number,
# optional sign, optional exponent": NaN, Infinity, hex and type suffixes need
# other letters.
VECTOR_CHARS = r"\A\[[0-9eE+\-. ,]*\]\z"
ENTRY_ID_TEXT = r"\A[+-]?[0-9]+\z"

DUMP_SCHEMA = "id string, embedding string, content string"


def vector_text(vec: Column) -> Column:
    """``[x1, x2, ...]`` with each float in its shortest round-trip form."""
    return F.concat(
        F.lit("["), F.array_join(F.transform(vec, lambda x: x.cast("string")), ", "), F.lit("]")
    )


def dump_name(model_label: str, run_date: datetime.date | None = None) -> str:
    """``vectors-<model>-<dd-Mon-yyyy>.csv``, the model label made file-safe."""
    run_date = run_date or datetime.datetime.now(datetime.timezone.utc).date()
    months = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "-" for ch in model_label).strip("-")
    return f"vectors-{safe}-{run_date.day:02d}-{months[run_date.month - 1]}-{run_date.year}.csv"


def write_vector_dump(vectors: DataFrame, path: str, with_content: bool = False) -> str:
    """Write ``id, embedding[, content]`` as CSV with a header row and no index."""
    cols = [F.col("id").cast("string").alias("id"), vector_text(F.col("embedding")).alias("embedding")]
    if with_content:
        cols.append(F.col("content"))
    (
        vectors.select(*cols)
        .write.mode("errorifexists")
        .option("header", True)
        # Text is stored as is: no trimming, and empty text stays distinct from null.
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def read_vector_dump(spark: SparkSession, path: str) -> DataFrame:
    """Rows of a dump folder as ``file, line, id, embedding, content`` text cells.

    ``line`` numbers the data lines of each part file from 2 (the header is
    line 1) in the order they are read.
    """
    raw = (
        spark.read.schema(DUMP_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty cell is null and a quoted one ("") the empty
        # string; a control character as the null token keeps them apart.
        .option("nullValue", "\u0001")
        .csv(path)
        .withColumn("file", F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1))
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    numbered = ordinal_by_buckets(raw, ["file"], "_seq", "_n")
    return numbered.select(
        "file", (F.col("_n") + F.lit(1)).cast("long").alias("line"), "id", "embedding", "content"
    )


def parse_dump_rows(rows: DataFrame, dim: int = 384) -> DataFrame:
    """Validate and parse dump rows.

    Adds ``entry_id BIGINT``, ``vector ARRAY<FLOAT>`` and ``rule`` (null when
    the line is accepted, else the first rule it breaks: ``id_format``,
    ``embedding_format`` or ``embedding_length``).  Each element is parsed
    once (``try_cast`` to FLOAT gives the nearest float); the format check
    is one linear character-class match plus "every element parsed to a
    finite float".
    """
    id_cell = F.trim(F.coalesce(F.col("id"), F.lit("")), F.lit(" "))
    emb_cell = F.coalesce(F.col("embedding"), F.lit(""))
    inner = F.substring(emb_cell, 2, F.length(emb_cell) - 2)
    id_num = id_cell.try_cast("bigint")
    id_ok = (id_cell == F.lit("")) | (id_cell.rlike(ENTRY_ID_TEXT) & id_num.isNotNull())
    parsed = rows.withColumn(
        "_elements",
        F.when(
            emb_cell.rlike(VECTOR_CHARS),
            F.transform(F.split(inner, ",", -1), lambda x: F.trim(x, F.lit(" ")).try_cast("float")),
        ),
    )
    emb_empty = emb_cell == F.lit("")
    finite = F.forall("_elements", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    emb_shape = F.col("_elements").isNotNull() & finite
    emb_len = F.size("_elements") == F.lit(dim)
    rule = (
        F.when(~id_ok, F.lit("id_format"))
        .when(~emb_empty & ~emb_shape, F.lit("embedding_format"))
        .when(~emb_empty & ~emb_len, F.lit("embedding_length"))
    )
    return (
        parsed.withColumn("rule", rule)
        .withColumn("entry_id", F.when(F.col("rule").isNull() & (id_cell != F.lit("")), id_num))
        .withColumn("vector", F.when(F.col("rule").isNull() & ~emb_empty, F.col("_elements")))
        .drop("_elements")
    )


def load_vector_dumps(rows: DataFrame, existing_vectors: DataFrame, dim: int = 384):
    """Accepted lines with new vector ids, and the quarantined lines.

    Accepted lines get ids ``M+1, M+2, ...`` in order of file name then line,
    where ``M`` is the largest id of ``existing_vectors``.  Returns
    ``(accepted, quarantine)``: accepted has ``file, line, id, entry_id,
    embedding, content``; quarantine has ``file, line, rule``.
    """
    # Parsing is the costly part; it runs once, and both the numbering and
    # the quarantine read the materialised result.
    parsed = reliable_checkpoint(parse_dump_rows(rows, dim))
    max_id = existing_vectors.agg(F.max("id")).first()[0] or 0
    accepted = parsed.where(F.col("rule").isNull())
    numbered = ordinal_by_buckets(accepted, ["file"], "line", "_n")
    out = numbered.select(
        "file",
        "line",
        (F.col("_n").cast("long") + F.lit(int(max_id))).alias("id"),
        "entry_id",
        F.col("vector").alias("embedding"),
        "content",
    )
    quarantine = parsed.where(F.col("rule").isNotNull()).select("file", "line", "rule")
    return out, quarantine
