"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH contents AS (
  SELECT doc_id, length(coalesce(text, '')) AS n_code_points,
         regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
  FROM documents)
SELECT doc_id,
       first(doc_id) OVER (PARTITION BY content ORDER BY n_code_points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM contents
"""

SIMILAR_EMBEDDINGS = """
WITH RECURSIVE usable AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
  WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
links AS (
  SELECT a.vec_id AS a, b.vec_id AS b
  FROM usable a JOIN usable b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id
  WHERE list_cosine_similarity(a.v, b.v) >= 0.95),
reach(a, b) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b)
SELECT a AS vec_id, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links,
       min(b) AS component_id, a = min(b) AS kept
FROM reach GROUP BY a
"""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
placed AS (
  SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
         generate_subscripts(words, 1) AS place
  FROM worded),
shingles AS (
  SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
  FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
  QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (
  SELECT doc_id, count(shingle) AS n_shingles
  FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
  FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * n >= 90 * (x.n_shingles + y.n_shingles - n)),
reach(doc_id, reached) AS (
  SELECT doc_id, doc_id FROM documents
  UNION SELECT doc_id, b FROM reach JOIN links ON a = reached)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BENCHMARK_MATCHES = r"""
WITH texts AS (
  SELECT true AS is_document, doc_id AS id, text FROM documents
  UNION ALL SELECT false, item_id, max(text) FROM benchmark WHERE item_id NOT NULL GROUP BY ALL),
counts AS MATERIALIZED (
  SELECT is_document, id, term, count(*) AS tf
  FROM texts, unnest(regexp_extract_all(
         translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS terms(term)
  GROUP BY ALL),
postings AS (SELECT id AS doc_id, term, tf FROM counts WHERE is_document),
lengths AS (SELECT doc_id, sum(tf) AS n FROM postings GROUP BY ALL),
corpus AS (SELECT count(*) AS n_documents, sum(n) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 25 + 75 * n * n_documents // n_terms AS m FROM lengths, corpus),
weights AS (
  SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM postings, corpus GROUP BY term, n_documents),
scores AS (
  SELECT item_id, doc_id,
         sum(repeats * w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
  FROM (SELECT id AS item_id, term, tf AS repeats FROM counts WHERE NOT is_document)
  JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""

INFILLING_EXAMPLES = r"""
WITH lined AS (
  SELECT doc_id, coalesce(text, '') AS whole,
         regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
         sha256('7:' || doc_id) AS digest
  FROM documents),
drawn AS (
  SELECT *, [('0x' || digest[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h FROM lined),
cut AS (
  SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a,
         greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
         CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') THEN 'plain'
              WHEN h[4] % 100 < 50 THEN 'spm' ELSE 'psm' END AS form
  FROM drawn),
parts AS (
  SELECT *, coalesce(array_to_string(lines[1 : a], ''), '') AS head,
         coalesce(array_to_string(lines[a + 1 : b], ''), '') AS gap,
         coalesce(array_to_string(lines[b + 1 : n], ''), '') AS tail
  FROM cut)
SELECT doc_id, n, form,
       CASE WHEN form <> 'plain' THEN length(head) END AS prefix_chars,
       CASE WHEN form <> 'plain' THEN length(gap) END AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || gap
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || gap
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""
