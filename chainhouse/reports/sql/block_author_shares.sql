WITH made AS (
    SELECT *, block_number - row_number() OVER (PARTITION BY author ORDER BY block_number) AS streak
    FROM served_blocks WHERE author IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY author, streak) AS streak_length,
           count(extra_data) OVER (PARTITION BY author, extra_data) AS tag_uses
    FROM made
),
authors AS (
    SELECT author_hex, count(*) AS block_count, max(streak_length) AS longest_streak,
           first(lower(hex(extra_data)) ORDER BY tag_uses DESC, extra_data) AS usual_extra_data_hex
    FROM counted GROUP BY ALL
)
SELECT author_hex, row_number() OVER ranking AS "position", block_count,
       block_count / sum(block_count) OVER () AS "share",
       sum(block_count) OVER ranking / sum(block_count) OVER () AS cumulative_share,
       usual_extra_data_hex, longest_streak
FROM authors
WINDOW ranking AS (ORDER BY block_count DESC, author_hex)
