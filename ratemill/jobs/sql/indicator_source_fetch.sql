-- The last reply to the first page of every country's every indicator.
-- uses: indicator_paged_fetch
SELECT * EXCLUDE (page) FROM indicator_paged_fetch WHERE page = 1
