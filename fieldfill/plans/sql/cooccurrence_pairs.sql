-- Distinct ordered co-author pairs of papers before 2023.
WITH p AS (SELECT DISTINCT Paper_ID FROM papers WHERE Submission_Date < TIMESTAMP '2023-01-01'),
pa AS (SELECT DISTINCT Author_ID, Paper_ID FROM paper_authors JOIN p USING (Paper_ID))
SELECT a.Author_ID AS src, b.Author_ID AS dst, count(DISTINCT a.Paper_ID) AS papers
FROM pa a JOIN pa b ON a.Paper_ID = b.Paper_ID AND a.Author_ID <> b.Author_ID GROUP BY ALL
