SELECT * FROM typed_csv
