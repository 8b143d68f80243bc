SELECT hospital_id, year(discharge_date)::INTEGER AS discharge_year, count(*) AS discharges,
       count(*) FILTER (is_readmitted) AS readmitted, readmitted / discharges AS readmission_rate
FROM {{discharge_outcomes}}
GROUP BY hospital_id, discharge_year
