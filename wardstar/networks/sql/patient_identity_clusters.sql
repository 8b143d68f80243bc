-- Two names are one edit apart if they are equal once the same place is cut from both, or from one.
WITH RECURSIVE records AS (
    SELECT patient_id, lower(patient_name) AS name, lower(gender) AS gender,
           lower(blood_type) AS blood_type
    FROM dim_patients
    WHERE patient_id <> -1
), cuts AS (
    SELECT *, name[:place - 1] || name[place + 1:] AS shortened
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM records)
), links (one, other) AS (
    SELECT a.patient_id, b.patient_id FROM records a JOIN records b USING (name)
    WHERE name <> '' AND (a.gender = b.gender OR a.blood_type = b.blood_type)
    UNION
    SELECT a.patient_id, b.patient_id
    FROM cuts a JOIN cuts b USING (gender, blood_type, place, shortened)
    UNION
    SELECT unnest([a.patient_id, b.patient_id]), unnest([b.patient_id, a.patient_id])
    FROM cuts a JOIN records b USING (gender, blood_type)
    WHERE a.shortened = b.name AND b.name <> ''
), reachable (patient_id, other) AS (
    SELECT patient_id, patient_id FROM records
    UNION
    SELECT patient_id, links.other FROM reachable JOIN links ON one = reachable.other
)
SELECT patient_id, min(other) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY patient_id
