-- Every observation of every distinct reply.
-- uses: indicator_flatten
SELECT * FROM indicator_flatten
