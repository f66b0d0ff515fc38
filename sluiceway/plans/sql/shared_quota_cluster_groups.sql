WITH RECURSIVE senders AS (
    SELECT DISTINCT client_id, source_cluster FROM routed WHERE source_cluster IS NOT NULL
),
links AS (
    SELECT DISTINCT one.source_cluster AS here, other.source_cluster AS there
    FROM senders AS one JOIN senders AS other USING (client_id)
),
reachable (source_cluster, here) AS (
    SELECT here, there FROM links
    UNION
    SELECT source_cluster, there FROM reachable JOIN links USING (here)
),
members AS (SELECT source_cluster, min(here) AS group_name FROM reachable GROUP BY ALL),
sizes AS (
    SELECT group_name, count(DISTINCT source_cluster) AS group_clusters,
        count(DISTINCT client_id) AS group_clients, count(*) AS group_requests
    FROM routed JOIN members USING (source_cluster) GROUP BY ALL
)
SELECT source_cluster, sizes.* FROM members JOIN sizes USING (group_name)
