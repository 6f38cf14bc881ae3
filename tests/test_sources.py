"""Readers: nested source records from YAML, snapshots partitioned by language."""

import os
import tempfile

from pyspark.sql import functions as F

from kosha.sources.snapshot import id_range, read_snapshot, snapshot_entries, with_token_arrays
from kosha.sources.source_records import import_entries, import_relations, read_source_yaml

# Made-up dictionary records for the test, in the source file's layout.
SOURCE_YAML = """- id: 5
  head: ಅ
  entry: ಅಂಕ
  phone: aṅka
  origin: ''
  info: 'numeral'
  defs:
    - id: 7
      entry: a number; a mark.
      type: noun
    - id: 8
      entry: (fig.) a score
      type: ''
- id: 6
  head: ಅ
  entry: ಅಂಕು
  phone: ''
  origin: 'skt'
  info: ''
  defs:
    - id: 7
      entry: a number; a mark.
      type: noun
- id: 9
  head: ಕ
  entry: ಕಿವಿ
  phone: kivi
  origin: ''
  info: ''
  defs: []
"""


def test_yaml_reader_and_import(spark):
    folder = tempfile.mkdtemp(prefix="yaml-")
    with open(os.path.join(folder, "dict.yaml"), "w", encoding="utf-8") as fh:
        fh.write(SOURCE_YAML)
    records = read_source_yaml(spark, folder)
    rows = {r.id: r for r in records.collect()}
    assert sorted(rows) == [5, 6, 9]
    assert [d.id for d in rows[5].defs] == [7, 8] and rows[9].defs == []
    imported = import_entries(records, 100)
    entries = imported.collect()
    kinds = sorted((r.source_kind, r.source_id) for r in entries)
    assert kinds == [("def", 7), ("def", 8), ("head", 5), ("head", 6), ("head", 9)]
    head5 = [r for r in entries if (r.source_kind, r.source_id) == ("head", 5)][0]
    assert head5.phones == ["aṅka"] and head5.notes == "numeral" and head5.lang == "kannada"
    head6 = [r for r in entries if (r.source_kind, r.source_id) == ("head", 6)][0]
    assert head6.phones == [] and head6.notes == "skt"
    assert sorted(r.id for r in entries) == list(range(101, 106))
    rels = import_relations(records, imported, 50).collect()
    assert sorted((r.from_source_id, r.to_source_id, tuple(r.types)) for r in rels) == [
        (5, 7, ("noun",)), (5, 8, ()), (6, 7, ("noun",))
    ]


def test_snapshot_keeps_empty_language(spark):
    rows = [(1, "g1", "x", "", "english"), (2, "g2", "y", "", ""), (3, "g3", "z", "", None), (3, "g3", "z", "", None)]
    df = spark.createDataFrame(rows, "id bigint, guid string, content string, initial string, lang string")
    from kosha.operators.integrity import apply_defaults

    full = apply_defaults(df)
    path = os.path.join(tempfile.mkdtemp(prefix="snap-"), "entries")
    stored = snapshot_entries(full, path)
    assert sorted((r.id, r.lang) for r in stored.collect()) == [(1, "english"), (2, ""), (3, None)]
    assert [r.id for r in read_snapshot(spark, path, lang="").collect()] == [2]
    assert read_snapshot(spark, path, lang="english").where(F.col("id") == 1).count() == 1


def test_database_ids_bound_the_read():
    assert id_range((5, 400_000)) == (5, 400_001)
    assert id_range((None, None)) == (0, 1)


def test_database_tokens_become_arrays(spark):
    texts = ["'cat':3 'fat':2,4A", "'o''clock' 'a b':1", r"'back\\slash'", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "tokens string")
    found = [r.tokens for r in with_token_arrays(rows).collect()]
    assert found == [["cat", "fat"], ["o'clock", "a b"], ["back\\slash"], [], None]
