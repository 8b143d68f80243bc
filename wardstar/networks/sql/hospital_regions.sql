WITH RECURSIVE places AS (
    SELECT hospital_id, radians(hospital_latitude) AS north, radians(hospital_longitude) AS east
    FROM dim_hospitals
    WHERE hospital_id <> -1 AND abs(hospital_latitude) <= 90 AND abs(hospital_longitude) <= 180
), links (one, other) AS (
    SELECT a.hospital_id, b.hospital_id
    FROM places a JOIN places b
      ON 2 * 6371 * asin(least(1, sqrt(
             sin((a.north - b.north) / 2) ** 2
             + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2))) <= 50
), reachable (hospital_id, other) AS (
    FROM links
    UNION
    SELECT hospital_id, links.other FROM reachable JOIN links ON one = reachable.other
), hospitals AS (
    SELECT hospital_id, region_id, count(admission_id) AS admissions, sum(billing_amount) AS billing
    FROM (SELECT hospital_id, min(other) AS region_id FROM reachable GROUP BY hospital_id)
    LEFT JOIN fact_admissions USING (hospital_id)
    GROUP BY ALL
)
SELECT hospital_id, region_id, count(*) OVER region AS region_hospitals, admissions,
       (sum(admissions) OVER region)::BIGINT AS region_admissions,
       coalesce(sum(billing) OVER region, 0)::DECIMAL(22, 2) AS region_billing,
       admissions / nullif(region_admissions, 0) AS admission_share
FROM hospitals
WINDOW region AS (PARTITION BY region_id)
