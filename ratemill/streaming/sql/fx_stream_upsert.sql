-- The raw rates after all replies, as one batch merge leaves them.
-- uses: fx_upsert
SELECT * EXCLUDE (action) FROM fx_upsert
