SELECT word, count(*) AS count
FROM (SELECT unnest(string_split(line_text, ' ')) AS word FROM text_lines)
GROUP BY word
