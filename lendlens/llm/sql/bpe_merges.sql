-- Every way to make a token of two others. A token's id is its rank, and its bytes are spelt in hex.
SELECT head.id AS token, tail.id AS follower, splits.id AS rank
FROM (SELECT id, spelling, unnest(range(2, length(spelling), 2)) AS cut FROM vocabulary) AS splits
JOIN vocabulary AS head ON head.spelling = splits.spelling[:cut]
JOIN vocabulary AS tail ON tail.spelling = splits.spelling[cut + 1:]
