WITH RECURSIVE spokes AS (
    SELECT DISTINCT person_id AS one, min(person_id) OVER (PARTITION BY external_id) AS other
    FROM names WHERE person_id IS NOT NULL AND external_id <> 'S000000000'
), links AS (
    SELECT one, other FROM spokes UNION SELECT other, one FROM spokes
), labels(person_id, cluster_id) USING KEY (person_id) AS (
    SELECT DISTINCT person_id, person_id FROM names WHERE person_id IS NOT NULL
    UNION ALL
    SELECT other, min(changed.cluster_id)
    FROM labels changed
    JOIN links ON one = changed.person_id
    JOIN recurring.labels held ON held.person_id = other
    WHERE changed.cluster_id < held.cluster_id
    GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labels
