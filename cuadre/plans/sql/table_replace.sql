SELECT * EXCLUDE (snapshot_date)
FROM ventas_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM mornings)
