WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY dataset_name) AS n
    FROM (SELECT DISTINCT dataset_name, place_link FROM store_records WHERE place_link IS NOT NULL)
)
SELECT a.dataset_name AS name_a, b.dataset_name AS name_b, a.n AS n_a, b.n AS n_b, count(*) AS n_shared,
    n_shared / (a.n + b.n - n_shared) AS jaccard
FROM members a JOIN members b ON a.place_link = b.place_link AND a.dataset_name < b.dataset_name
GROUP BY 1, 2, 3, 4 HAVING jaccard >= 0.5
