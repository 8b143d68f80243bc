SELECT hospital_id, date_trunc('month', night_date)::DATE AS month_start,
       sum(occupied_beds)::BIGINT AS bed_nights,
       bed_nights / day(last_day(min(night_date))) AS mean_occupancy,
       max(occupied_beds) AS peak_beds,
       first(night_date ORDER BY occupied_beds DESC, night_date) AS peak_night
FROM {{daily_occupancy}}
GROUP BY hospital_id, month_start
