WITH documents AS (
  SELECT response_id, lookup_name, (CASE WHEN json_valid(body) THEN body END)::JSON AS document
  FROM (SELECT DISTINCT * FROM tag_responses)
),
tags AS (SELECT *, json_extract(document, '$.artist.tags.tag') AS tag FROM documents),
leading_tags AS (
  SELECT *, (CASE WHEN json_type(tag) = 'ARRAY' THEN json_extract(tag, '$[*]') ELSE [tag] END)[1:5] AS five
  FROM tags
),
rated AS (
  SELECT *, CASE
    WHEN document IS NULL OR json_type(document, '$.artist') = 'NULL' THEN 'error'
    WHEN json_type(document, '$.artist.tags') IS NULL THEN 'not_found'
    WHEN json_type(document, '$.artist.tags') <> 'OBJECT' THEN 'error'
    WHEN tag IS NULL OR tag::VARCHAR IN ('null', '""', '[]', '0', 'false') THEN 'no_tags'
    WHEN list_bool_and([json_type(t, '$.name') IS NOT DISTINCT FROM 'VARCHAR' FOR t IN five]) THEN 'enriched'
    ELSE 'error'
  END AS status
  FROM leading_tags
)
-- DuckDB lower-cases letter by letter, so the dotted I and the final sigma are handled first.
SELECT response_id, lookup_name, status,
       CASE WHEN status = 'enriched' THEN [
         lower(regexp_replace(
           replace(json_extract_string(t, '$.name'), 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
         FOR t IN five
       ] ELSE [] END AS genres
FROM rated
