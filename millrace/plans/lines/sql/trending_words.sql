WITH hourly AS (
    SELECT date_trunc('hour', timezone('UTC', written_at)) AS window_start, word, count(*) AS uses
    FROM (SELECT written_at, unnest(string_split(line_text, ' ')) AS word FROM text_lines)
    WHERE word <> ''
    GROUP BY ALL
), compared AS (
    SELECT this.*, coalesce(earlier.uses, 0) AS previous_uses
    FROM hourly this
    LEFT JOIN hourly earlier ON earlier.word = this.word AND earlier.window_start = this.window_start - INTERVAL 1 HOUR
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY uses - previous_uses DESC, word))::INTEGER AS rank,
       word, uses, previous_uses
FROM compared
WHERE uses > previous_uses
QUALIFY rank <= 5
