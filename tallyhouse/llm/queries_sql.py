"""DuckDB SQL equivalents of two queries in :mod:`~tallyhouse.llm.queries`."""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), linked AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark),
phrases AS (
    SELECT item_id,
           unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place,
           unnest([words[i + 1:i + 10] FOR i IN range(len(words))]) AS ahead
    FROM docs
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(phrase))) AS word
    FROM places JOIN phrases ON ahead[1] = phrase[1] AND ahead[:len(phrase)] = phrase
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       item_ids IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
