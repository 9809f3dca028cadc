-- Every day of three centuries in both spellings, so that dates are looked up instead of parsed.
SELECT strftime(d, '%Y-%m-%d') AS iso, strftime(d, '%m/%d/%Y') AS us, d::DATE AS on_day
FROM generate_series(DATE '1850-01-01', DATE '2149-12-31', INTERVAL 1 DAY) AS days(d)
