-- Every link is listed, and the smallest number is passed along them until nothing changes.
-- uses: valid_crimes
WITH RECURSIVE points AS MATERIALIZED (
    SELECT dr_no, crm_cd, event_at, y, x FROM valid_crimes WHERE placed
), links AS MATERIALIZED (
    SELECT DISTINCT a.dr_no AS one, p.dr_no AS other
    FROM (
        SELECT *, unnest([x - 1, x, x + 1]) AS near_x
        FROM (SELECT *, unnest([y - 1, y, y + 1]) AS near_y FROM points)
    ) a
    JOIN points p ON p.crm_cd = a.crm_cd AND p.y = near_y AND p.x = near_x
    WHERE a.dr_no <> p.dr_no AND abs(epoch(a.event_at) - epoch(p.event_at)) <= 7 * 86400
), labels(dr_no, series_no) USING KEY (dr_no) AS (
    SELECT DISTINCT one, one FROM links
    UNION ALL
    SELECT other, min(changed.series_no)
    FROM labels changed JOIN links ON one = changed.dr_no
    JOIN recurring.labels known ON known.dr_no = other
    WHERE changed.series_no < known.series_no GROUP BY other
)
SELECT *, count(*) OVER (PARTITION BY series_no) AS series_size FROM labels
