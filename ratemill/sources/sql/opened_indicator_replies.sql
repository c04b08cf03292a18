-- Distinct indicator replies, each with its JSON document, whether that holds observations, and its page count.
SELECT *, coalesce(json_array_length(doc, '$[1]') > 0, false) AS has_data,
       CASE WHEN json_type(doc, '$[0].pages') = 'UBIGINT' THEN TRY_CAST(doc ->> '$[0].pages' AS INT) END AS pages
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM indicator_responses)
