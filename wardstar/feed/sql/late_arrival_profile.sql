WITH sendings AS (
    SELECT DISTINCT batch_id, source_admission_id, date_of_admission FROM {{clean_admissions}}
), arrivals AS (
    SELECT batch_id, min(received_at)::DATE AS arrived FROM raw_admissions GROUP BY batch_id
), lags AS (
    SELECT batch_id, arrived - date_of_admission AS lag,
           batch_id > min(batch_id) OVER (PARTITION BY source_admission_id) AS was_sent_before
    FROM sendings JOIN arrivals USING (batch_id)
)
SELECT batch_id,
       CASE WHEN lag < 0 THEN 'future' WHEN lag <= 30 THEN '0-30' WHEN lag <= 180 THEN '31-180'
            WHEN lag <= 365 THEN '181-365' ELSE 'over 365' END AS lag_band,
       count(*) AS admissions, count(*) FILTER (was_sent_before) AS sent_before,
       max(lag)::INTEGER AS max_lag_days
FROM lags
GROUP BY ALL
