-- The bytes of each document's tokens in their order, and how many of its ids the vocabulary knows.
SELECT document, count(*) AS known, unhex(string_agg(spelling, '' ORDER BY position)) AS decoded
FROM document_ids JOIN vocabulary USING (id)
GROUP BY document
