-- The unquoted fields of whatever the enclosing statement has named `lines`; none if the quoting is broken.
SELECT line_id,
       CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
           nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
           FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)
       ] ELSE [] END AS f
FROM lines WHERE line <> ''
