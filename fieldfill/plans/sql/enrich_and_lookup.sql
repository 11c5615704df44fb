-- Validation badges with their user looked up in the class lookup.
WITH b AS (SELECT Id, any_value(UserId) AS UserId FROM badges GROUP BY Id),
tr AS (SELECT t.Id, t.Class, b.UserId FROM badge_tasks t JOIN b USING (Id) WHERE t.split = 'train' AND b.UserId IS NOT NULL),
cnt AS (SELECT UserId, Class, count(*) AS n FROM tr GROUP BY ALL),
um AS (SELECT UserId, Class, n, total FROM (
         SELECT *, row_number() OVER (PARTITION BY UserId ORDER BY n DESC, Class) AS rn, sum(n) OVER (PARTITION BY UserId) AS total
         FROM cnt) WHERE rn = 1),
dc AS (SELECT Class AS dflt FROM (SELECT Class, count(*) AS n FROM badge_tasks WHERE split = 'train' GROUP BY Class)
       ORDER BY n DESC, Class LIMIT 1)
SELECT t.Id, b.UserId, coalesce(um.Class, dc.dflt) AS prediction, um.Class IS NOT NULL AS matched
FROM badge_tasks t LEFT JOIN b USING (Id) LEFT JOIN um ON um.UserId = b.UserId CROSS JOIN dc WHERE t.split = 'val'
