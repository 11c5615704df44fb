-- Authorship to paper to category.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Paper_ID) AS rn FROM papers) WHERE rn = 1),
pa AS (SELECT DISTINCT Author_ID, Paper_ID FROM paper_authors),
hist AS (SELECT pa.Author_ID, pa.Paper_ID, c.Category, p.Submission_Date
         FROM pa JOIN p USING (Paper_ID) JOIN categories c ON c.Category_ID = p.Primary_Category_ID)
SELECT * FROM hist
