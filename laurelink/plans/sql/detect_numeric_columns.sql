-- For every column of every delivered catalogue file, whether all its values are numbers.
WITH parsed AS (
    SELECT file_name, line_no, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda field: if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
    ) AS fields
    FROM catalogue_csv
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), cells AS (
    SELECT file_name, line_no, len(fields) AS width, generate_subscripts(fields, 1)::INT AS column_no,
           unnest(fields) AS text
    FROM parsed
), filled AS (
    SELECT file_name, width, column_no, text AS value,
           if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), text, NULL) AS number
    FROM cells
    WHERE line_no > 0 AND text <> ''
)
SELECT file_name, column_no, text AS column_name, count(value) AS n_values, count(number) AS n_numeric,
       n_values = n_numeric AS is_numeric, if(is_numeric, min(try_cast(number AS DOUBLE)), NULL) AS min_value,
       if(is_numeric, max(try_cast(number AS DOUBLE)), NULL) AS max_value
FROM cells LEFT JOIN filled USING (file_name, width, column_no)
WHERE line_no = 0
GROUP BY file_name, column_no, text
