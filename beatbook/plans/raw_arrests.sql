-- Both arrest downloads with their era.
SELECT *, 'archive' AS era FROM arrest_archive
UNION ALL
SELECT *, 'current' FROM arrest_current
