-- Recency-weighted most frequent category of each author before 2023.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Paper_ID) AS rn FROM papers) WHERE rn = 1),
pa AS (SELECT DISTINCT Author_ID, Paper_ID FROM paper_authors),
hist AS (SELECT pa.Author_ID, pa.Paper_ID, c.Category, p.Submission_Date
         FROM pa JOIN p USING (Paper_ID) JOIN categories c ON c.Category_ID = p.Primary_Category_ID),
wt AS (SELECT Author_ID, Category, CASE WHEN Submission_Date >= TIMESTAMP '2022-01-01' THEN 4
                                       WHEN Submission_Date >= TIMESTAMP '2021-01-01' THEN 3
                                       WHEN Submission_Date >= TIMESTAMP '2020-01-01' THEN 2 ELSE 1 END AS w
       FROM hist WHERE Submission_Date < TIMESTAMP '2023-01-01'),
s AS (SELECT Author_ID, Category, sum(w) AS weight FROM wt GROUP BY ALL)
SELECT Author_ID, Category, CAST(weight AS BIGINT) AS weight FROM (
  SELECT *, row_number() OVER (PARTITION BY Author_ID ORDER BY weight DESC, Category ASC) AS rn FROM s) WHERE rn = 1
