-- Own weighted category before each task date, else the overall mode then.
WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Paper_ID) AS rn FROM papers) WHERE rn = 1),
pa AS (SELECT DISTINCT Author_ID, Paper_ID FROM paper_authors),
hist AS (SELECT pa.Author_ID, pa.Paper_ID, c.Category, p.Submission_Date
         FROM pa JOIN p USING (Paper_ID) JOIN categories c ON c.Category_ID = p.Primary_Category_ID),
tasks AS (SELECT DISTINCT Author_ID, date, Category FROM author_tasks),
own_w AS (SELECT t.Author_ID, t.date, h.Category,
                 sum(CASE WHEN h.Submission_Date >= t.date - INTERVAL 1 YEAR THEN 4
                          WHEN h.Submission_Date >= t.date - INTERVAL 2 YEAR THEN 3
                          WHEN h.Submission_Date >= t.date - INTERVAL 3 YEAR THEN 2 ELSE 1 END) AS w
          FROM (SELECT DISTINCT Author_ID, date FROM tasks) t JOIN hist h ON h.Author_ID = t.Author_ID AND h.Submission_Date < t.date
          GROUP BY ALL),
own AS (SELECT Author_ID, date, Category FROM (
          SELECT *, row_number() OVER (PARTITION BY Author_ID, date ORDER BY w DESC, Category) AS rn FROM own_w) WHERE rn = 1),
dates AS (SELECT DISTINCT date FROM tasks),
all_c AS (SELECT d.date, h.Category, count(*) AS n FROM dates d JOIN hist h ON h.Submission_Date < d.date GROUP BY ALL),
dflt AS (SELECT date, Category FROM (
          SELECT *, row_number() OVER (PARTITION BY date ORDER BY n DESC, Category) AS rn FROM all_c) WHERE rn = 1)
SELECT t.Author_ID, t.date, t.Category AS actual, coalesce(o.Category, d.Category) AS prediction,
       CASE WHEN o.Category IS NOT NULL THEN 'own' ELSE 'default' END AS source
FROM tasks t LEFT JOIN own o USING (Author_ID, date) LEFT JOIN dflt d USING (date)
