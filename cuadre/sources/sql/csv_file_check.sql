SELECT file_id, status,
       CASE WHEN header IS NOT NULL THEN coalesce(missing_columns, '') END AS missing_columns,
       CASE WHEN header IS NOT NULL THEN COLUMNS('records$') END
FROM file_verdicts
