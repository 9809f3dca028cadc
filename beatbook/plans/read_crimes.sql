-- Raw crimes with their dates and clock read, null where that fails.
-- uses: raw_crimes calendar clocks
SELECT r.*, reported.on_day AS reported_on, occurred.on_day AS event_date, since_midnight,
    occurred.on_day + since_midnight AS event_at,
    coalesce(vict_age BETWEEN 0 AND 120 AND vict_sex IN ('M', 'F'), false) AS valid
FROM raw_crimes r
LEFT JOIN calendar reported ON reported.iso = date_rptd[:10]
LEFT JOIN calendar occurred ON occurred.iso = date_occ[:10]
LEFT JOIN clocks ON clocks.text = time_occ
