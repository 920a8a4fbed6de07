SELECT * FROM file_fields
