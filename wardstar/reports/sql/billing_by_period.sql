SELECT date_role, grain, date_trunc(grain, day)::DATE AS period_start, count(*) AS admissions,
       count(billing_amount) AS billed_admissions,
       sum(billing_amount)::DECIMAL(22, 2) AS total_billing
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM {{facts_by_role}})
GROUP BY ALL
