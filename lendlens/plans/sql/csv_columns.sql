-- The names in each delivered file's header, numbered from 1.
SELECT file_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS field_no, len(names) AS width
FROM (SELECT file_name, string_split(line_text, ',') AS names FROM application_csv_lines WHERE line_no = 1)
