-- `moves` is the full matrix of the shares of its score that one hospital passes to another.
WITH RECURSIVE edges AS {{hospital_transfers}},
nodes AS (
    SELECT hospital_id, count(*) OVER () AS node_count,
           (SELECT coalesce(sum(transfers), 0)::BIGINT FROM edges
            WHERE to_hospital_id = hospital_id) AS transfers_in,
           (SELECT coalesce(sum(transfers), 0)::BIGINT FROM edges
            WHERE from_hospital_id = hospital_id) AS transfers_out
    FROM (SELECT from_hospital_id AS hospital_id FROM edges UNION SELECT to_hospital_id FROM edges)
), moves AS MATERIALIZED (
    SELECT a.hospital_id AS sender, b.hospital_id AS receiver,
           0.15 / a.node_count + 0.85 * if(a.transfers_out = 0, 1 / a.node_count,
                                           coalesce(transfers, 0) / a.transfers_out) AS share
    FROM nodes a JOIN nodes b USING (node_count)
    LEFT JOIN edges ON from_hospital_id = a.hospital_id AND to_hospital_id = b.hospital_id
), scores (iteration, hospital_id, score) AS (
    SELECT 0, hospital_id, 1 / node_count FROM nodes
    UNION ALL
    SELECT iteration + 1, receiver, sum(score * share)
    FROM scores JOIN moves ON sender = hospital_id
    WHERE iteration < 20
    GROUP BY iteration, receiver
)
SELECT hospital_id, score, transfers_in, transfers_out
FROM scores JOIN nodes USING (hospital_id)
WHERE iteration = 20
