-- Each record once, with the standard JSON object that its payload starts with, if any.
SELECT * EXCLUDE (braces),
       CASE WHEN json_valid(braces)
             AND NOT regexp_matches(regexp_replace(braces, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')
            THEN braces END AS body
FROM (SELECT DISTINCT *,
             regexp_extract(record_value,
                            '^[ \t\r\n]*(' || repeat('\{(?:"(?:[^"\\]|\\.)*"|[^{}"]|', 8)
                            || ' ' || repeat(')*\}', 8) || ')',
                            1) AS braces
      FROM topic_records)
