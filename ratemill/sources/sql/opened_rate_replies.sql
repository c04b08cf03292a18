-- Distinct rate replies, each with its JSON document and whether it is usable.
SELECT *, coalesce(http_status < 400 AND json_type(doc, '$.rates') = 'OBJECT'
                   AND (len(json_keys(doc, '$.rates')) = 0 OR (doc ->> '$.timestamp') IS NOT NULL), false) AS usable
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM fx_responses)
