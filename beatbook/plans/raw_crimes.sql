-- Both crime downloads with their era.
SELECT *, 'archive' AS era FROM crime_archive
UNION ALL
SELECT *, 'current' FROM crime_current
