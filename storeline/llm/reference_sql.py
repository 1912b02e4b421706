"""Plain SQL for results that SQL can state, over the same tables."""

from __future__ import annotations

RANKED_SEARCH = r"""
WITH terms AS (
  SELECT doc_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9A-Za-z\x{80}-\x{10FFFF}]+')) AS term
  FROM documents),
frequency AS (SELECT doc_id, term, count(*) AS tf FROM terms GROUP BY ALL),
length AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM frequency GROUP BY ALL),
corpus AS (SELECT count(*) AS texts, sum(n)::BIGINT AS total FROM length),
weight AS (
  SELECT term, floor(1000 * ln((2 * texts + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM frequency, corpus GROUP BY term, texts),
wanted AS (
  SELECT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9A-Za-z\x{80}-\x{10FFFF}]+')) AS term
  FROM benchmark),
scores AS (
  SELECT item_id, doc_id,
    sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * texts) // total))))::BIGINT AS score
  FROM wanted JOIN weight USING (term) JOIN frequency USING (term) JOIN length USING (doc_id), corpus
  GROUP BY ALL)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
