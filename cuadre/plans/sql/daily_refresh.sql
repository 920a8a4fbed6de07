SELECT * FROM snapshot_reports
