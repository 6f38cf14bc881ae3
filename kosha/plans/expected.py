"""DuckDB statements of what the jobs return, over views named like the tables.

They restate each job's definition as plain SQL (brute-force cross products
included) and serve as an independent check of the Spark plans in tests.
"""

from __future__ import annotations

_VALID = (
    "embedding IS NOT NULL AND len(embedding) = {dim} "
    "AND list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[]) > 0"
)

# Exact top-k hit list of every probe vector, ties by vector id.
_HITS = f"""
p AS (
  SELECT query_id, embedding::DOUBLE[] AS e FROM probe_vectors WHERE {_VALID.format(dim=384)}
),
v AS (
  SELECT id, entry_id, embedding::DOUBLE[] AS e FROM sense_vectors WHERE {_VALID.format(dim=384)}
),
scored AS (
  SELECT p.query_id, v.id AS embedding_id, v.entry_id,
         list_dot_product(p.e, v.e) / (sqrt(list_dot_product(p.e, p.e)) * sqrt(list_dot_product(v.e, v.e))) AS relatedness
  FROM p CROSS JOIN v
),
ranked_hits AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY relatedness DESC, embedding_id) AS hit_rank
  FROM scored
),
hits AS (SELECT * FROM ranked_hits WHERE hit_rank <= 10)
"""

KNN_JOIN = f"""
WITH {_HITS}
SELECT query_id, hit_rank::INTEGER AS hit_rank, embedding_id, entry_id, relatedness FROM hits
"""


def _flat_body(score_agg: str) -> str:
    return f"""
{_HITS},
scores AS (
  SELECT query_id, entry_id, {score_agg}(relatedness) AS relatedness
  FROM hits WHERE entry_id IS NOT NULL GROUP BY query_id, entry_id
),
rel AS (
  SELECT DISTINCT id, from_id, to_id, types FROM dict_relations
  WHERE from_id IS NOT NULL AND to_id IS NOT NULL
),
ent AS (SELECT DISTINCT id, content, lang, phones, guid FROM dict_entries),
main_rows AS (
  SELECT s.query_id, r.id AS relation_id, r.from_id, r.to_id, r.types, 'main' AS result_type, s.relatedness
  FROM rel r JOIN scores s ON r.to_id = s.entry_id
),
hydrated AS (
  SELECT m.*, f.content AS from_lang_content, f.lang AS from_lang, f.phones AS from_lang_phones,
         f.guid AS from_lang_guid, t.content AS to_lang_content, t.lang AS to_lang, t.guid AS to_lang_guid
  FROM main_rows m JOIN ent f ON f.id = m.from_id JOIN ent t ON t.id = m.to_id
),
flat AS (
  SELECT query_id,
         row_number() OVER (PARTITION BY query_id ORDER BY relatedness DESC, from_id, relation_id)::INTEGER AS result_rank,
         relation_id, from_id, to_id, types, result_type, from_lang_content, from_lang, from_lang_phones,
         from_lang_guid, to_lang_content, to_lang, to_lang_guid, relatedness
  FROM hydrated
)
"""


_FLAT_SELECT = """
SELECT query_id, result_rank, relation_id, from_id, to_id, types, result_type, from_lang_content,
       from_lang, from_lang_phones, from_lang_guid, to_lang_content, to_lang, to_lang_guid, relatedness
FROM flat
"""

VECTOR_SEARCH_FLAT = "WITH " + _flat_body("min") + _FLAT_SELECT


def _nested(score_agg: str) -> str:
    return (
        "WITH "
        + _flat_body(score_agg)
        + """,
heads AS (
  SELECT query_id, from_id AS id, any_value(from_lang_content) AS content, any_value(from_lang) AS lang,
         array_to_string(any_value(from_lang_phones), ', ') AS phones, any_value(from_lang_guid) AS guid,
         min(result_rank) AS best,
         list(struct_pack(id := relation_id, relation_types := array_to_string(types, ', '),
                          guid := to_lang_guid, content := to_lang_content, relatedness := relatedness)
              ORDER BY result_rank) AS relations
  FROM flat GROUP BY query_id, from_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY best)::INTEGER AS entry_rank,
       id, content, lang, phones, guid, relations
FROM heads
"""
    )


VECTOR_SEARCH_NESTED = _nested("min")
SEARCH_MAX_SCORE = _nested("max")

SEARCH_WITH_SIBLINGS = (
    "WITH "
    + _flat_body("min")
    + """,
others AS (
  SELECT DISTINCT h.query_id, r.id AS relation_id, r.from_id, r.to_id, r.types, 'other' AS result_type,
         -1.0::DOUBLE AS relatedness
  FROM rel r JOIN (SELECT DISTINCT query_id, from_id FROM hydrated) h ON r.from_id = h.from_id
  WHERE NOT EXISTS (SELECT 1 FROM hydrated x WHERE x.query_id = h.query_id AND x.relation_id = r.id)
),
others_h AS (
  SELECT o.*, f.content AS from_lang_content, f.lang AS from_lang, f.phones AS from_lang_phones,
         f.guid AS from_lang_guid, t.content AS to_lang_content, t.lang AS to_lang, t.guid AS to_lang_guid
  FROM others o JOIN ent f ON f.id = o.from_id JOIN ent t ON t.id = o.to_id
),
both_rows AS (SELECT * FROM hydrated UNION ALL SELECT * FROM others_h)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY relatedness DESC, from_id, relation_id)::INTEGER AS result_rank,
       relation_id, from_id, to_id, types, result_type, from_lang_content, from_lang, from_lang_phones,
       from_lang_guid, to_lang_content, to_lang, to_lang_guid, relatedness
FROM both_rows
"""
)

DISPLAY_RESULTS = (
    "WITH "
    + _flat_body("min")
    + """
SELECT query_id, result_rank, from_lang_content AS headword, array_to_string(from_lang_phones, ', ') AS phones,
       array_to_string(types, ', ') AS relation_types, to_lang_content AS definition,
       printf('%.3f', relatedness) AS score
FROM flat
"""
)

# White space as Python's str.split() knows it (29 characters), in RE2 syntax.
_WS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

CLEAN_DEFINITIONS = rf"""
WITH src AS (
  SELECT DISTINCT id, content FROM dict_entries WHERE lang = 'english' AND content IS NOT NULL
),
stripped AS (
  SELECT id, regexp_replace(regexp_replace(regexp_replace(content, '[\x{{0C80}}-\x{{0CFF}}]', '', 'g'),
                                           '{_WS}+', ' ', 'g'), '^ | $', '', 'g') AS t
  FROM src
),
kept AS (SELECT id, t FROM stripped WHERE regexp_matches(t, '[a-zA-Z]')),
parts AS (
  SELECT id, list_filter(list_transform(string_split(t, ';'),
                                        lambda p: regexp_replace(p, '^{_WS}+|{_WS}+$', '', 'g')),
                         lambda p: p <> '') AS ps
  FROM kept
)
SELECT id, (generate_subscripts(ps, 1) - 1)::INTEGER AS pos, regexp_replace(unnest(ps), '\.$', '') AS content
FROM parts
"""

EXTRACT_CROSS_REFERENCES = r"""
WITH src AS (
  SELECT DISTINCT id, content FROM dict_entries
  WHERE lang = 'english' AND regexp_matches(content, '[\x{0C80}-\x{0CFF}]')
),
toks AS (
  SELECT id, (generate_subscripts(string_split(content, ' '), 1) - 1) AS pos, unnest(string_split(content, ' ')) AS token
  FROM src
)
SELECT id, pos::INTEGER AS pos, regexp_replace(token, '[^\x{0C80}-\x{0CFF}]', '', 'g') AS term,
       regexp_replace(token, '[\x{0C80}-\x{0CFF}]', '', 'g') AS rest
FROM toks WHERE regexp_matches(token, '[\x{0C80}-\x{0CFF}]')
"""

LOOKUP_BY_PREFIX = """
WITH t AS (SELECT DISTINCT text FROM search_log WHERE text IS NOT NULL AND text <> '')
SELECT DISTINCT t.text, e.id AS entry_id, e.lang, e.content
FROM t JOIN dict_entries e ON lower(substring(e.content, 1, 49)) = lower(substring(t.text, 1, 49))
"""

LOOKUP_BY_INITIAL = """
WITH e AS (SELECT DISTINCT initial, id, content, lang FROM dict_entries WHERE initial <> '')
SELECT initial, id, content, lang,
       row_number() OVER (PARTITION BY initial ORDER BY content, id)::INTEGER AS position
FROM e
"""

LOOKUP_BY_TAGS = """
SELECT DISTINCT id, content, lang, tags FROM dict_entries WHERE tags = ['fig']
"""

MATCH_TOKENS = """
WITH t AS (SELECT DISTINCT text FROM search_log WHERE text IS NOT NULL),
w AS (
  SELECT text, list_distinct(list_transform(regexp_extract_all(text, '[A-Za-z]+'), lambda x: lower(x))) AS words
  FROM t
),
e AS (SELECT DISTINCT id, tokens FROM dict_entries)
SELECT w.text, e.id AS entry_id, len(w.words)::INTEGER AS n_tokens
FROM w JOIN e ON len(w.words) > 0 AND list_has_all(e.tokens, w.words)
"""

LATENCY_HISTOGRAM = """
WITH b AS (
  SELECT unnest([0.005, 0.01, 0.025, 0.05, 0.075, 0.1, 0.25, 0.5, 0.75, 1.0, 2.5, 5.0, 7.5, 10.0,
                 'infinity'::DOUBLE]::DOUBLE[]) AS le
),
m AS (SELECT metric, count(*) AS total_count, sum(seconds) AS total_seconds FROM stage_timings GROUP BY metric)
SELECT m.metric, b.le,
       (SELECT count(*) FROM stage_timings s WHERE s.metric = m.metric AND s.seconds <= b.le)::BIGINT AS bucket_count,
       m.total_count::BIGINT AS total_count, m.total_seconds
FROM m CROSS JOIN b
"""

CHECK_ROWS = """
WITH e AS (SELECT DISTINCT * FROM dict_entries),
r AS (SELECT DISTINCT * FROM dict_relations),
c AS (SELECT DISTINCT * FROM dict_comments),
v AS (SELECT DISTINCT * FROM sense_vectors),
rules AS (
  SELECT 'dict_entries' AS source_table, id AS row_id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN guid IS NULL THEN 'not_null:guid' END,
    CASE WHEN content IS NULL THEN 'not_null:content' END, CASE WHEN initial IS NULL THEN 'not_null:initial' END,
    CASE WHEN weight IS NULL THEN 'not_null:weight' END, CASE WHEN tokens IS NULL THEN 'not_null:tokens' END,
    CASE WHEN lang IS NULL THEN 'not_null:lang' END, CASE WHEN tags IS NULL THEN 'not_null:tags' END,
    CASE WHEN phones IS NULL THEN 'not_null:phones' END, CASE WHEN notes IS NULL THEN 'not_null:notes' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN content = '' THEN 'content_empty' END, CASE WHEN lang = '' THEN 'lang_empty' END,
    CASE WHEN status NOT IN ('pending', 'enabled', 'disabled') THEN 'status_invalid' END]) AS rule
  FROM e
  UNION ALL
  SELECT 'dict_relations', id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN types IS NULL THEN 'not_null:types' END,
    CASE WHEN tags IS NULL THEN 'not_null:tags' END, CASE WHEN notes IS NULL THEN 'not_null:notes' END,
    CASE WHEN status IS NULL THEN 'not_null:status' END,
    CASE WHEN status NOT IN ('pending', 'enabled', 'disabled') THEN 'status_invalid' END])
  FROM r
  UNION ALL
  SELECT 'dict_comments', id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END, CASE WHEN from_id IS NULL THEN 'not_null:from_id' END,
    CASE WHEN comments IS NULL THEN 'not_null:comments' END])
  FROM c
  UNION ALL
  SELECT 'sense_vectors', id, unnest([
    CASE WHEN id IS NULL THEN 'not_null:id' END,
    CASE WHEN embedding IS NOT NULL AND len(embedding) <> 384 THEN 'dimension' END])
  FROM v
)
SELECT DISTINCT source_table, row_id, rule FROM rules WHERE rule IS NOT NULL
"""

CHECK_UNIQUE = """
WITH e AS (SELECT DISTINCT * FROM dict_entries),
r AS (SELECT DISTINCT * FROM dict_relations),
c AS (SELECT DISTINCT * FROM dict_comments),
v AS (SELECT DISTINCT * FROM sense_vectors)
SELECT 'dict_entries' AS source_table, 'id' AS key_name, id::VARCHAR AS key_value, count(*)::BIGINT AS rows
FROM e WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dict_entries', 'guid', guid, count(*) FROM e WHERE guid IS NOT NULL GROUP BY guid HAVING count(*) > 1
UNION ALL
SELECT 'dict_relations', 'id', id::VARCHAR, count(*) FROM r WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'dict_relations', 'from_id,to_id', from_id::VARCHAR || ',' || to_id::VARCHAR, count(*)
FROM r WHERE from_id IS NOT NULL AND to_id IS NOT NULL GROUP BY from_id, to_id HAVING count(*) > 1
UNION ALL
SELECT 'dict_comments', 'id', id::VARCHAR, count(*) FROM c WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'sense_vectors', 'id', id::VARCHAR, count(*) FROM v WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

CHECK_REFERENCES = """
WITH ids AS (SELECT DISTINCT id FROM dict_entries WHERE id IS NOT NULL),
refs AS (
  SELECT 'dict_relations' AS source_table, 'from_id' AS source_column, id AS row_id, from_id AS missing_id FROM dict_relations
  UNION ALL SELECT 'dict_relations', 'to_id', id, to_id FROM dict_relations
  UNION ALL SELECT 'dict_comments', 'from_id', id, from_id FROM dict_comments
  UNION ALL SELECT 'dict_comments', 'to_id', id, to_id FROM dict_comments
  UNION ALL SELECT 'sense_vectors', 'entry_id', id, entry_id FROM sense_vectors
)
SELECT DISTINCT * FROM refs WHERE missing_id IS NOT NULL AND missing_id NOT IN (SELECT id FROM ids)
"""

CASCADE_DELETE = """
WITH d AS (SELECT DISTINCT id FROM dict_entries WHERE status = 'disabled')
SELECT DISTINCT 'dict_entries' AS source_table, id AS row_id FROM dict_entries WHERE id IN (SELECT id FROM d)
UNION
SELECT DISTINCT 'dict_relations', id FROM dict_relations
WHERE from_id IN (SELECT id FROM d) OR to_id IN (SELECT id FROM d)
UNION
SELECT DISTINCT 'dict_comments', id FROM dict_comments
WHERE from_id IN (SELECT id FROM d) OR to_id IN (SELECT id FROM d)
"""

CASCADE_REKEY = """
WITH k AS (SELECT DISTINCT guid, id FROM dict_entries WHERE guid IS NOT NULL AND id IS NOT NULL),
m AS (
  SELECT k.id AS old_id, f.new_id FROM k JOIN (SELECT guid, min(id) AS new_id FROM k GROUP BY guid) f USING (guid)
  WHERE k.id <> f.new_id
)
SELECT DISTINCT 'dict_entries' AS source_table, e.id AS row_id, 'id' AS column_name, m.old_id, m.new_id
FROM dict_entries e JOIN m ON e.id = m.old_id
UNION
SELECT DISTINCT 'dict_relations', r.id, 'from_id', m.old_id, m.new_id FROM dict_relations r JOIN m ON r.from_id = m.old_id
UNION
SELECT DISTINCT 'dict_relations', r.id, 'to_id', m.old_id, m.new_id FROM dict_relations r JOIN m ON r.to_id = m.old_id
UNION
SELECT DISTINCT 'dict_comments', c.id, 'from_id', m.old_id, m.new_id FROM dict_comments c JOIN m ON c.from_id = m.old_id
UNION
SELECT DISTINCT 'dict_comments', c.id, 'to_id', m.old_id, m.new_id FROM dict_comments c JOIN m ON c.to_id = m.old_id
"""

SNAPSHOT_ENTRIES = """
SELECT DISTINCT id, guid, content, initial, weight, tokens, lang, tags, phones, notes, status, created_at, updated_at
FROM dict_entries
"""

# A finite decimal number and a bracketed list of them, in RE2 syntax.
_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

_PARSED_DUMPS = rf"""
cells AS (
  SELECT file, line, trim(coalesce(id, ''), ' ') AS id_cell, coalesce(embedding, '') AS emb_cell, content
  FROM vector_dumps
),
checked AS (
  SELECT *,
    CASE
      WHEN NOT (id_cell = '' OR (regexp_full_match(id_cell, '[+-]?[0-9]+') AND TRY_CAST(id_cell AS BIGINT) IS NOT NULL))
        THEN 'id_format'
      WHEN emb_cell <> '' AND NOT regexp_full_match(emb_cell, '\[ *{_NUM}(?: *, *{_NUM})* *\]') THEN 'embedding_format'
      WHEN emb_cell <> '' AND len(string_split(emb_cell[2:-2], ',')) <> 384 THEN 'embedding_length'
    END AS rule
  FROM cells
),
accepted AS (
  SELECT file, line, TRY_CAST(nullif(id_cell, '') AS BIGINT) AS entry_id,
         CASE WHEN emb_cell <> '' THEN list_transform(string_split(emb_cell[2:-2], ','), lambda x: trim(x, ' ')::FLOAT) END AS embedding,
         content
  FROM checked WHERE rule IS NULL
)
"""

LOAD_VECTOR_DUMPS = f"""
WITH {_PARSED_DUMPS}
SELECT file, line,
       (SELECT coalesce(max(id), 0) FROM sense_vectors) + row_number() OVER (ORDER BY file, line) AS id,
       entry_id, embedding, content
FROM accepted
"""

EXACT_TOPK = f"""
WITH {_PARSED_DUMPS},
p AS (
  SELECT embedding::DOUBLE[] AS e FROM probe_vectors
  WHERE query_id = (SELECT min(query_id) FROM probe_vectors) AND {_VALID.format(dim=384)}
),
v AS (
  SELECT file, line, entry_id, embedding::DOUBLE[] AS e FROM accepted
  WHERE entry_id IS NOT NULL AND {_VALID.format(dim=384)}
),
s AS (
  SELECT v.file, v.line, v.entry_id,
         list_dot_product(p.e, v.e) / (sqrt(list_dot_product(p.e, p.e)) * sqrt(list_dot_product(v.e, v.e))) AS relatedness
  FROM p CROSS JOIN v
),
r AS (SELECT *, row_number() OVER (ORDER BY relatedness DESC, file, line) AS hit_rank FROM s)
SELECT hit_rank::INTEGER AS hit_rank, entry_id, file, line, relatedness FROM r WHERE hit_rank <= 10
"""

# Token count of the default hashing model: word runs of the lower-cased
# text plus its start and end markers.
ESTIMATE_EMBEDDING_COST = f"""
WITH frag AS ({CLEAN_DEFINITIONS})
SELECT count(*)::BIGINT AS fragments,
       coalesce(sum(len(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) + 2), 0)::BIGINT AS tokens,
       coalesce(sum(len(regexp_extract_all(lower(content), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) + 2), 0)::DOUBLE / 1000.0 * 0.0001 AS cost_usd
FROM frag
"""

LOAD_DICTIONARY = f"""
WITH broken AS (SELECT DISTINCT source_table, row_id FROM ({CHECK_ROWS}) AS rules),
sound_entries AS (
  SELECT DISTINCT e.* FROM dict_entries e
  WHERE NOT EXISTS (FROM broken b WHERE b.source_table = 'dict_entries' AND b.row_id IS NOT DISTINCT FROM e.id)
),
entries AS (
  SELECT 'dict_entries' AS source_table, e.id AS row_id, CASE
    WHEN s.id IS NULL THEN 'row'
    WHEN e.id > min(s.id) OVER (PARTITION BY e.guid) THEN 'duplicate' END AS reason
  FROM (SELECT DISTINCT * FROM dict_entries) e LEFT JOIN sound_entries s ON s.id = e.id
),
loaded AS (SELECT row_id AS id FROM entries WHERE reason IS NULL),
relations AS (
  SELECT r.id, r.from_id, r.to_id, CASE
    WHEN EXISTS (FROM broken b WHERE b.source_table = 'dict_relations' AND b.row_id IS NOT DISTINCT FROM r.id) THEN 'row'
    WHEN r.from_id IS NOT NULL AND r.from_id NOT IN (FROM loaded) THEN 'reference'
    WHEN r.to_id IS NOT NULL AND r.to_id NOT IN (FROM loaded) THEN 'reference' END AS reason
  FROM (SELECT DISTINCT * FROM dict_relations) r
)
FROM entries
UNION ALL
SELECT 'dict_relations', r.id, CASE
  WHEN r.reason IS NOT NULL THEN r.reason
  WHEN r.id > (SELECT min(o.id) FROM relations o WHERE o.reason IS NULL AND o.from_id = r.from_id AND o.to_id = r.to_id)
  THEN 'duplicate' END
FROM relations r
UNION ALL
SELECT 'dict_comments', c.id, CASE
  WHEN EXISTS (FROM broken b WHERE b.source_table = 'dict_comments' AND b.row_id IS NOT DISTINCT FROM c.id) THEN 'row'
  WHEN c.from_id IS NOT NULL AND c.from_id NOT IN (FROM loaded) THEN 'reference'
  WHEN c.to_id IS NOT NULL AND c.to_id NOT IN (FROM loaded) THEN 'reference' END
FROM (SELECT DISTINCT * FROM dict_comments) c
UNION ALL
SELECT 'sense_vectors', v.id, CASE
  WHEN EXISTS (FROM broken b WHERE b.source_table = 'sense_vectors' AND b.row_id IS NOT DISTINCT FROM v.id) THEN 'row' END
FROM (SELECT DISTINCT * FROM sense_vectors) v
"""
