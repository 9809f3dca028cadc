-- Every readable clock text with the time since midnight that it stands for.
SELECT lpad(hhmm, width::INT, '0') AS text, to_minutes(m) AS since_midnight
FROM (SELECT m, (m // 60 * 100 + m % 60)::VARCHAR AS hhmm FROM range(1441) AS minutes(m))
JOIN range(1, 5) AS widths(width) ON width >= length(hhmm)
