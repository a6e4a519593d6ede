-- Byte-pair encoding of words that start as one row per byte. A row knows the token that follows it, so each step
-- is a join with the merges. It contracts each word's leftmost pair of least rank; a word without one is settled.
WITH RECURSIVE tokens AS (
    SELECT word, position, token, follower, false AS settled FROM word_bytes
    UNION ALL
    SELECT
        word,
        position - coalesce(position > place, false)::INTEGER,
        CASE WHEN position = place + 1 THEN merged ELSE token END,
        CASE WHEN position = place - 1 THEN merged ELSE follower END,
        place IS NULL
    FROM tokens
    LEFT JOIN (
        SELECT word, (choice >> 32)::INTEGER AS merged, (choice & 4294967295)::INTEGER AS place
        FROM (
            SELECT word, min((rank::BIGINT << 32) + position) AS choice
            FROM tokens JOIN merges USING (token, follower)
            WHERE NOT settled
            GROUP BY word
        )
    ) USING (word)
    WHERE NOT settled AND position IS DISTINCT FROM place
)
SELECT word, token FROM tokens WHERE settled ORDER BY word, position
