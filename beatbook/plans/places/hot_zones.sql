-- The first block is passed on between touching blocks until nothing changes.
-- uses: valid_crimes
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY y, x) AS id
    FROM (
        SELECT y, x, count(*) AS crimes FROM valid_crimes WHERE placed
        GROUP BY y, x QUALIFY crimes >= avg(crimes) OVER ()
    )
), links AS MATERIALIZED (
    SELECT a.id AS one, b.id AS other
    FROM (SELECT *, unnest([y - 1, y, y + 1]) AS near_y FROM hot) a
    JOIN hot b ON b.y = near_y AND abs(a.x - b.x) <= 1
), labels(id, first_id) USING KEY (id) AS (
    SELECT id, id FROM hot
    UNION ALL
    SELECT other, min(changed.first_id)
    FROM labels changed JOIN links ON one = changed.id
    JOIN recurring.labels known ON known.id = other
    WHERE changed.first_id < known.first_id GROUP BY other
)
SELECT b.y, b.x, b.crimes, z.y AS zone_y, z.x AS zone_x,
    count(*) OVER (PARTITION BY first_id) AS zone_blocks,
    sum(b.crimes) OVER (PARTITION BY first_id)::BIGINT AS zone_crimes
FROM hot b JOIN labels USING (id) JOIN hot z ON z.id = first_id
