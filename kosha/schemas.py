"""Declared schemas of the dictionary tables and of the job results.

Every reader passes one of these to ``spark.read.schema(...)`` so no job
depends on schema inference.  All ids are widened to BIGINT.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
DOUBLE = T.DoubleType()
FLOAT = T.FloatType()
TS = T.TimestampType()
WEIGHT = T.DecimalType(38, 18)
STR_ARRAY = T.ArrayType(T.StringType())
VECTOR = T.ArrayType(T.FloatType())


def _fields(*spec) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


ENTRIES = _fields(
    ("id", LONG),
    ("guid", STR),
    ("content", STR),
    ("initial", STR),
    ("weight", WEIGHT),
    ("tokens", STR_ARRAY),
    ("lang", STR),
    ("tags", STR_ARRAY),
    ("phones", STR_ARRAY),
    ("notes", STR),
    ("status", STR),
    ("created_at", TS),
    ("updated_at", TS),
)

RELATIONS = _fields(
    ("id", LONG),
    ("from_id", LONG),
    ("to_id", LONG),
    ("types", STR_ARRAY),
    ("tags", STR_ARRAY),
    ("notes", STR),
    ("weight", WEIGHT),
    ("status", STR),
    ("created_at", TS),
    ("updated_at", TS),
)

COMMENTS = _fields(
    ("id", LONG),
    ("from_id", LONG),
    ("to_id", LONG),
    ("comments", STR),
    ("created_at", TS),
)

SENSE_VECTORS = _fields(("id", LONG), ("entry_id", LONG), ("embedding", VECTOR))

PROBE_VECTORS = _fields(
    ("query_id", LONG),
    ("text", STR),
    ("model", STR),
    ("embedding", VECTOR),
    ("asked_at", TS),
)

VECTOR_DUMPS = _fields(
    ("file", STR),
    ("line", LONG),
    ("id", STR),
    ("embedding", STR),
    ("content", STR),
)

SOURCE_DEF = T.StructType(
    [
        T.StructField("id", LONG, True),
        T.StructField("entry", STR, True),
        T.StructField("type", STR, True),
    ]
)

SOURCE_RECORDS = _fields(
    ("id", LONG),
    ("head", STR),
    ("entry", STR),
    ("phone", STR),
    ("origin", STR),
    ("info", STR),
    ("defs", T.ArrayType(SOURCE_DEF)),
)

SEARCH_LOG = _fields(
    ("query_id", LONG),
    ("asked_at", TS),
    ("received_at", TS),
    ("endpoint", STR),
    ("text", STR),
)

SOURCE_LINES = _fields(("file", STR), ("line", LONG), ("text", STR))

STAGE_TIMINGS = _fields(
    ("metric", STR),
    ("seconds", DOUBLE),
    ("observed_at", TS),
    ("query_id", LONG),
)

TABLES = {
    "dict_entries": ENTRIES,
    "dict_relations": RELATIONS,
    "dict_comments": COMMENTS,
    "sense_vectors": SENSE_VECTORS,
    "probe_vectors": PROBE_VECTORS,
    "vector_dumps": VECTOR_DUMPS,
    "source_records": SOURCE_RECORDS,
    "search_log": SEARCH_LOG,
    "stage_timings": STAGE_TIMINGS,
    "source_lines": SOURCE_LINES,
}

# Result shapes.
HITS = "query_id bigint, hit_rank int, embedding_id bigint, entry_id bigint, relatedness double"

FLAT_RESULT = (
    "query_id bigint, result_rank int, relation_id bigint, from_id bigint, to_id bigint, "
    "types array<string>, result_type string, from_lang_content string, from_lang string, "
    "from_lang_phones array<string>, from_lang_guid string, to_lang_content string, "
    "to_lang string, to_lang_guid string, relatedness double"
)

RELATION_ITEM = T.StructType(
    [
        T.StructField("id", LONG, True),
        T.StructField("relation_types", STR, True),
        T.StructField("guid", STR, True),
        T.StructField("content", STR, True),
        T.StructField("relatedness", DOUBLE, True),
    ]
)

NESTED_RESULT = T.StructType(
    [
        T.StructField("query_id", LONG, True),
        T.StructField("entry_rank", T.IntegerType(), True),
        T.StructField("id", LONG, True),
        T.StructField("content", STR, True),
        T.StructField("lang", STR, True),
        T.StructField("phones", STR, True),
        T.StructField("guid", STR, True),
        T.StructField("relations", T.ArrayType(RELATION_ITEM), True),
    ]
)
