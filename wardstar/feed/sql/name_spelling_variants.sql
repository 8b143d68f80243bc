WITH spellings AS (
    SELECT field_name, lower(value) AS match_key, cell, count(*) AS lines
    FROM {{cleaned_cells}}
    WHERE field_name IN ('doctor', 'hospital', 'insurance_provider') AND value <> ''
    GROUP BY ALL
), members (field_name, member_id, name) AS (
    SELECT 'doctor', doctor_id, doctor_name FROM dim_doctors
    UNION ALL SELECT 'hospital', hospital_id, hospital_name FROM dim_hospitals
    UNION ALL SELECT 'insurance_provider', insurance_id, insurance_provider FROM dim_insurance
)
SELECT field_name, match_key, sum(lines)::BIGINT AS line_count, count(*) AS spellings,
       first(cell ORDER BY lines DESC, cell) AS commonest_spelling,
       (SELECT min(member_id) FROM members m
        WHERE m.field_name = s.field_name AND lower(rtrim(m.name, ' ')) = s.match_key) AS member_id
FROM spellings s
GROUP BY field_name, match_key
