SELECT unnest(['csv', 'json', 'parquet']) AS format, * FROM monthly_report
