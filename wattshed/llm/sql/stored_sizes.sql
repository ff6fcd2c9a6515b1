-- The bytes that a shard stores for each document.
SELECT doc_id, coalesce(strlen(text), 0) + 16 AS size
FROM documents
